"""Runnable jobs: each loads the stored order tables from a folder and returns a DataFrame.

``orderflow.plans.batch`` holds the batch queries, ``orderflow.plans.update``
the jobs that write the order tables, and ``orderflow.plans.streams`` the
Structured Streaming jobs.
"""
