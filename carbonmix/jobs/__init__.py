"""Batch jobs that modify a store. Each is idempotent, so it is safe to rerun after a crash."""
