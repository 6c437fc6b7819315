"""Runnable jobs: each takes ``(spark, base)`` and returns the result DataFrame."""
