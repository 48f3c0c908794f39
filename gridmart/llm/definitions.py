"""DuckDB reference queries that validate the results, or parts of results, expressible in SQL."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

BASE_LICENSE_POSITIONS_SQL = (_SQL_DIR / "base_license_places.sql").read_text()
BASE_QUALITY_COUNTS_SQL = (_SQL_DIR / "base_quality_counts.sql").read_text()
DUPLICATE_GROUPS_SQL = (_SQL_DIR / "copy_groups.sql").read_text()
