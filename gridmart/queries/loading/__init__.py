"""Loading staged and landed files into the raw tables, nightly or as a backfill."""
