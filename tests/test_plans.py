"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from strandline.plans.catalog import all_queries
from strandline.sources.archives import SEQUENCE_MARKER, read_members
from strandline.sources.fastq import FASTQ
from strandline.sources.files import read_whole_files
from strandline.sources.genbank import extract_features
from strandline.sources.large_files import FileList
from strandline.sources.records import parse_files
from tests.support import make_file_table, write_files


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, sample_dataset, plan_of):
    return lambda name: plan_of(all_queries()[name](spark, sample_dataset))


def test_parsing_avoids_shuffle_and_splits_files_once(spark, tmp_path, plan_of):
    files_df = read_whole_files(spark, f"{write_files(tmp_path, {'a': 'x'})}/*")
    reads_plan = plan_of(parse_files(files_df, FASTQ))
    features_plan = plan_of(extract_features(files_df))
    assert "Exchange" not in reads_plan + features_plan
    for plan in (reads_plan, features_plan):
        assert len(re.findall(r"replace\((value|body)#", plan)) == 1
    assert "Python" not in features_plan


@pytest.mark.parametrize("name", ["reads_keep_valid", "reads_keep_invalid"])
def test_validation_avoids_shuffle_and_python_udfs(query_plan, name):
    plan = query_plan(name)
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("pending_files", "sequence"),
        ("staged_file_inventory", "sequence"),
        ("staged_table_reuse_check", "sequence"),
        ("reads_qc_by_file", "description"),
        ("genome_batch_manifest", "body"),
        ("annotation_retry_list", "body"),
        ("genome_feature_census", "feature_qualifiers"),
    ],
)
def test_unused_wide_columns_are_pruned(query_plan, name, column):
    assert column not in query_plan(name)


def test_subsample_uses_keys_only_and_limits_before_shuffle(
    query_plan, plan_of, written
):
    fetch_plan = query_plan("read_pairs_subsample")
    keys_df, sample_df = (table.rows for table in written)
    assert keys_df.columns == ["file_path", "record_id"] and "sequence" not in plan_of(
        sample_df
    )
    assert (
        "row_number(), 25, Partial" in plan_of(sample_df)
        and "LeftSemi BuildRight" in fetch_plan
    )


@pytest.mark.parametrize(
    "name", ["fastq_quality_offset_ingest", "read_adapter_quality_trim"]
)
def test_materialized_rows_are_not_recomputed(
    query_plan, written, sample_dataset, name
):
    plan = query_plan(name)
    assert len(written) == 1 and sample_dataset not in plan and "Exchange" not in plan


def test_only_files_with_duplicate_paths_are_shuffled(spark, plan_of):
    unique_df = make_file_table(spark, {str(i): "text" for i in range(100)})
    for files_df, n_shuffled in (
        (unique_df, []),
        (unique_df.union(unique_df.where("file_path = 7")), ["2"]),
    ):
        deduplicated_df = read_whole_files(spark, files_df)
        assert len(deduplicated_df.collect()) == 100
        row_count_pattern = (
            r"ShuffleQueryStage .*rowCount=(\d+)\)\n.*Exchange.*\n.*SortAggregate"
        )
        assert re.findall(row_count_pattern, plan_of(deduplicated_df)) == n_shuffled


def test_archive_splitting_avoids_shuffle_and_python_udfs(spark, tmp_path, plan_of):
    archive_dir = write_files(tmp_path, {"part-0": f"{SEQUENCE_MARKER}path\ntext\n"})
    plan = plan_of(read_members(spark, f"{archive_dir}/part-*", SEQUENCE_MARKER))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_large_files_are_not_cached(spark, tmp_path, plan_of):
    source = FileList(spark, f"{write_files(tmp_path, {'a.fq': '@r'})}/a.fq")
    assert "InMemoryRelation" not in plan_of(source.records(FASTQ))
