from __future__ import annotations

import pytest

from gridmart.plans.store import Store
from gridmart.sources.scratch import Scratch
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import write_tables
from tests.support.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )
