"""Batch jobs that move data in and out: polling, validating, loading, importing, exporting and publishing."""
