"""Readers and writers: stored tables, the message stream and file exports."""
