"""Data sources and sinks: datasets, text files, stored tables and scratch storage."""
