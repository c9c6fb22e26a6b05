"""Readers for the input tables and message streams, and restart-safe sinks."""
