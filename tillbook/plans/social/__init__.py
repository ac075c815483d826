"""Social media engagement analysis by platform, post type and posting time."""
