"""Storage I/O for input tables, match files, pipeline state, stored tables and reports."""
