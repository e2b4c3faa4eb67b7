"""Composed analyses. Each module holds pure DataFrame functions and ``run_*(spark, root)`` jobs."""
