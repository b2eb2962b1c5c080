"""Batch jobs that run operators and write the resulting tables and reports."""
