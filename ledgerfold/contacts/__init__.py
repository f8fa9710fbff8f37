"""Contact ingestion: insert new contacts and detect duplicates."""
