"""Storage I/O for raw files, lake tables, scratch space and serving targets."""
