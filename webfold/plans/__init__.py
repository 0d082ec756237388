"""Runnable jobs.  Every public function takes ``(spark, base)`` where ``base``
is the folder holding the input tables, and returns a DataFrame."""
