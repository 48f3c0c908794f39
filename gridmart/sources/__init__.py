"""Storage layer: declared schemas, input readers, stored tables and scratch space."""
