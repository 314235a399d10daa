"""I/O for input tables, JSON responses, CSV files, scratch space and versioned tables."""
