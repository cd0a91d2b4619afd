"""Batch jobs that read files and maintain stored tables."""
