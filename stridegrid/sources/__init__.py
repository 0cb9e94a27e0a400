"""Readers and writers: stored tables, raw message topics, tracker feeds and history sinks."""
