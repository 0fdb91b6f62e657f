"""Data sources: file directories, the message broker and the SQL warehouse."""
