"""Batch jobs: each reads its input, validates it, and writes its output idempotently."""
