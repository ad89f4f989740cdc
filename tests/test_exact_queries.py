"""Test every query's schema, and compare exact queries with brute-force and SQL references."""

import re
from pathlib import Path

import duckdb
import pytest

from strandline.plans.catalog import all_queries
from strandline.plans.sql import get_sql_statements
from tests.brute_force import assembly, files, regions, sequences
from tests.support import Dataset, assert_same_rows

QUERIES = all_queries()
BRUTE_FORCE_QUERIES = {
    name: function
    for module in (assembly, files, regions, sequences)
    for name, function in vars(module).items()
    if name in QUERIES
}
SQL_STATEMENTS = get_sql_statements()
QUERY_GUIDE = (Path(__file__).parents[1] / "docs/queries.md").read_text()


def run_sql(statement: str, folder: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.execute(statement).fetchall()


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_query_returns_expected_rows(query_result, dataset, name):
    assert_same_rows(query_result.rows, BRUTE_FORCE_QUERIES[name](Dataset(dataset)))
    if name in SQL_STATEMENTS:
        assert_same_rows(query_result.rows, run_sql(SQL_STATEMENTS[name], dataset))


@pytest.mark.parametrize("name", QUERIES)
def test_query_schema_matches_docs(query_result, name):
    (section,) = (
        text for text in QUERY_GUIDE.split("\n### ") if text.startswith(f"{name}\n")
    )
    assert re.findall(r"`(\w+)`\s\((\w+)\)", section) == query_result.columns


def test_every_sql_statement_has_brute_force_query():
    assert set(SQL_STATEMENTS) <= set(BRUTE_FORCE_QUERIES)
