"""I/O for source tables, data exchange files, versioned tables, report directories and scratch storage."""
