"""Change audit: apply inserts, updates and deletes to a table, and record the old and new values of each."""
