"""Table readers and the log store (per-batch partitions, commit rows and
versioned tables)."""
