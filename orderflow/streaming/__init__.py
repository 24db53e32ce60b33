"""Structured Streaming jobs of the order flow.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (a batch rewrites its own output folder), so a
restart or a retried batch after a lost executor never duplicates rows.
"""
