"""Structured Streaming jobs that update tables incrementally.

Files can arrive days late and corrections later still, so no job sets a watermark and late data is
never dropped. Each job can recover from a stop at any point and produces the same table regardless
of how the input is split into micro-batches.
"""
