"""Idempotent, restartable incremental loads of new and changed orders."""
