"""Churn analysis: inactivity-based churn from order dates, cancellation profiling, and a cancellation classifier."""
