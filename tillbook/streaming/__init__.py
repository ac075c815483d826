"""Structured Streaming versions of the batch loads.

Each job maintains versioned tables under its own directory. Their final contents depend only on the rows
received, regardless of arrival order, micro-batch boundaries or restarts. Watermarks are not used,
because late-arriving data must never be dropped.
"""
