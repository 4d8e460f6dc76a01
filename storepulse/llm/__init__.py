"""Operators for building text training corpora: filtering, deduplication, extraction, encoding and archives."""
