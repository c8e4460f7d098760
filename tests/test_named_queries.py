"""Test that named queries are documented and those without a SQL definition handle empty input."""

from pathlib import Path

import pytest

from shelfscope.plans.catalog import named_queries
from shelfscope.plans.definitions import list_definitions

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_definitions()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in docs] == []
