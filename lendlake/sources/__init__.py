"""Data I/O: table schemas, the delimited export, outputs and shared scratch space."""
