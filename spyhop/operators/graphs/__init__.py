"""Iterative graph algorithms built from joins and aggregates, with state checkpointed to shared storage."""
