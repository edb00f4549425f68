"""Batch jobs. Each takes ``(spark, source, target)``, reads ``source`` and writes to ``target``.

Jobs are idempotent: rerunning after an interrupted or successful run produces the same tables.
"""
