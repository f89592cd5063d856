"""I/O for typed tables, text directories, atomic outputs and shared scratch space."""
