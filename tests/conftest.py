"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import pytest

from tests.odd_data import make_edge_case_tables, write_dataset
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def odd_files(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset with no valid edges, profiles or events."""
    return write_dataset(
        tmp_path_factory.mktemp("empty"),
        {"follow_edges": [(None, 1)], "watchlists": [("a", 1)]},
    )
