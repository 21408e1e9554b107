"""Landed-data readers and writers, and flattening of raw payloads into rows."""
