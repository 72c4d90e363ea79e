"""Readers and writers for input tables, CSV files, the month-partitioned table and scratch directories."""
