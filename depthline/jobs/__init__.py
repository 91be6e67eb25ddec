"""Idempotent jobs that modify stored tables."""
