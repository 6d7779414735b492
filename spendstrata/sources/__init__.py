"""Reading the input tables and CSV exports, and writing results."""
