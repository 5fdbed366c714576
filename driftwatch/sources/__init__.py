"""Readers and writers: table schemas, stored tables, result lines and the JSON alert log."""
