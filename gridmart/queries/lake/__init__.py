"""Lake publishing, the lake's daily mart, and reconciliation against the warehouse."""
