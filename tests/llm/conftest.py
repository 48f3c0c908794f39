from __future__ import annotations

import pytest

from tests.support.session import get_shared_tables_path


@pytest.fixture(scope="session")
def corpus_dir():
    return get_shared_tables_path("sf0.01")


@pytest.fixture
def separate_tasks(spark):
    """Disable AQE partition coalescing so that tests can inspect how rows are distributed."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
