"""Table schemas and readers, and the date-partitioned table store."""
