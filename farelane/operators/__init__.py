"""Batch operators: DataFrame transformations and the jobs that update stored tables."""
