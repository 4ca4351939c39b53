"""Table-agnostic DataFrame operators that take column names and plain arguments."""
