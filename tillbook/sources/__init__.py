"""Table I/O: declared schemas, readers, exports and shop storage."""
