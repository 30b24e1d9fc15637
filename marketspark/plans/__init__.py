"""Idempotent batch jobs that modify a store. Each can be safely rerun after an interruption."""
