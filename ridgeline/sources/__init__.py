"""Table readers, landing-line ingest and the warehouse store."""
