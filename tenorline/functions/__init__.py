"""Table-independent expressions that take and return ``Column`` objects."""
