"""Jobs that ingest raw tracker data and keep stored tables up to date."""
