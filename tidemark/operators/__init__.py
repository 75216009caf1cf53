"""Table-to-table jobs over the archive: lookups, reports, ingest and drift."""
