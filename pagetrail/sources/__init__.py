"""Readers for the raw tables and file-based sources and sinks."""
