"""Structured Streaming jobs that keep tables up to date as files arrive.

Readings can arrive weeks late and must not be dropped, so a watermark cannot bound the state store. Instead,
the jobs keep their state in a `PartitionedStateTable` on shared storage, and each micro-batch touches only
the date and grid bucket partitions that its rows belong to.
"""
