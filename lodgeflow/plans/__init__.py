"""Whole jobs: read the stored tables under a base folder, run an operator, return its result.

Every job takes ``(spark, base_dir)`` plus keyword parameters with defaults, so
it can be scheduled as is.  Defaults leave optional filters off, so a job covers
whole tables.
"""
