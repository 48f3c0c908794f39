"""Batch jobs. Each reads stored data, applies operators and writes tables, and is safe to rerun."""
