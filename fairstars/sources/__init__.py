"""I/O for input tables, text files, persisted outputs and the shared scratch directory."""
