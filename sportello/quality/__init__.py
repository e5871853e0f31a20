"""Data quality checks for the raw tables, which declare no constraints, and the derived marts."""
