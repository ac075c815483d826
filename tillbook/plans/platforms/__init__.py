"""Marketing platform scoring and score-based budget allocation."""
