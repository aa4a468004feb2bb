"""Whole jobs.  Each takes ``(spark, root)``, reads the tables stored under
``root`` and returns its result as a DataFrame (lazy unless stated)."""
