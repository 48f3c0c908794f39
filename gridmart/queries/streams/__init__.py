"""Streaming jobs, each run until all available input has been processed."""
