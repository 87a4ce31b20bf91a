"""Raw feed schemas, readers and writers."""
