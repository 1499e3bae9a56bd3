"""Small tables that the tests build."""

from __future__ import annotations

import pytest


@pytest.fixture
def texts(spark):
    """Make a documents table from (doc_id, text) pairs, with columns whose names
    the operations also use."""
    def make(rows):
        return spark.createDataFrame(
            [(i, t, "x", "src", 1) for i, t in rows],
            "doc_id long, text string, key string, source string, n long")
    return make
