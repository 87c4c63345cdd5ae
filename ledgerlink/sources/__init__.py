"""Readers (tables, CSV exports, streams, generated events) and sinks."""
