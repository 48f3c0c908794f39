"""Data tests, diagnostics and feed monitoring."""
