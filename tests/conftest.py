"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from strandline.plans.catalog import all_queries
from strandline.session import build_session
from tests import awkward_data
from tests.support import collect_rows

MAX_CONCURRENT_QUERIES = 5


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dataset() -> str:
    """Return the path of the smallest provided dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory) -> str:
    """Write a small dataset of mostly edge cases and return its path."""
    dataset_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_dataset(dataset_dir, awkward_data.tables(seed=1))
    return str(dataset_dir)


@pytest.fixture
def written(monkeypatch) -> list[SimpleNamespace]:
    """Record ``rows`` and ``n_rows`` for each Parquet write, including intermediate tables."""
    tables = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path):
        original_write(writer, path)
        n_rows = sum(
            pq.read_metadata(file).num_rows for file in Path(path).rglob("*.parquet")
        )
        tables.append(SimpleNamespace(rows=writer._df, n_rows=n_rows))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return tables


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="check the queries on this dataset folder instead of the two usual ones",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("dataset", None) or ["awkward", "sample"]
        metafunc.parametrize("dataset", datasets, indirect=True)


def _resolve_dataset_dir(request, dataset: str) -> str:
    is_builtin = dataset in ("awkward", "sample")
    return request.getfixturevalue(f"{dataset}_dataset") if is_builtin else dataset


@pytest.fixture
def dataset(request) -> str:
    """Return the directory of each dataset that the queries are tested against."""
    return _resolve_dataset_dir(request, request.param)


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Submit the queries needed by a module's selected tests to a thread pool.

    Query planning dominates on small data, so running queries concurrently saves minutes.
    """

    def run_query(name: str, dataset_dir: str) -> SimpleNamespace:
        result_df = all_queries()[name](spark, dataset_dir)
        return SimpleNamespace(columns=result_df.dtypes, rows=collect_rows(result_df))

    selected_queries = [
        (
            item.callspec.params["name"],
            _resolve_dataset_dir(request, item.callspec.params["dataset"]),
        )
        for item in request.session.items
        if item.module is request.module and "query_result" in item.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            query: pool.submit(run_query, *query)
            for query in dict.fromkeys(selected_queries)
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def query_result(running_queries, name, dataset) -> SimpleNamespace:
    """Wait for query ``name`` to finish on ``dataset`` and return its ``columns`` and ``rows``."""
    return running_queries[name, dataset].result()
