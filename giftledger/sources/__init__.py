"""Table I/O: stage tables, landing CSV files, year splits."""
