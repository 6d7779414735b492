"""Column expressions, and the array routines that tasks apply to blocks of rows."""
