"""I/O for input tables, delivered files, the search service and the warehouse."""
