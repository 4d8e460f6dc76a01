"""Readers of landed tables and feeds, and idempotent sinks for micro-batches."""
