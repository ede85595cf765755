"""Readers: declared-schema tables, message archives and streams, text."""
