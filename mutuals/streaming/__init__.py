"""Structured Streaming jobs over the request, file and event feeds."""
