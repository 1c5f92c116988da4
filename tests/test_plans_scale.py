"""Tests for the query plan properties needed to scale on a cluster."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from shelfscan import Instance
from shelfscan.operators import files, joins, reports, selection, sizes
from shelfscan.queries.catalogue import catalogue
from shelfscan.queries.statements import build_statement
from shelfscan.sources.schemas import TABLES
from shelfscan.sources.scratch import materialize
from tests.comparing import assert_same_table, run_sql
from tests.instances import write_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark, set_conf):
    """Return a DataFrame with a third of its rows on one key, and scale Spark's skew thresholds down to match."""
    set_conf(
        NO_BROADCAST
        | {
            "spark.sql.shuffle.partitions": "30",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    return spark.range(60_000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def max_rows_per_task(df) -> int:
    """Return the maximum number of rows produced by a single task."""
    return (
        df.withColumn("task", spark_partition_id())
        .toPandas()["task"]
        .value_counts()
        .max()
    )


def test_skew_join_splits_hot_key_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert max_rows_per_task(skewed.join(counts_df, "key", "left")) >= 20_000
    assert max_rows_per_task(joins.skew_join(skewed, counts_df, "key")) < 5_000
    assert (
        joins.skew_join(skewed, counts_df, "key").where("count > 0").count() == 60_000
    )


@pytest.mark.usefixtures("as_if_large")
def test_one_to_many_join_splits_right_side_hot_key(spark, skewed):
    keys_df = spark.range(60_000).toDF("key")
    assert max_rows_per_task(keys_df.join(skewed, "key", "left")) >= 20_000
    assert (
        max_rows_per_task(joins.left_join_one_to_many(keys_df, skewed, ["key"])) < 5_000
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["scan_facts_enriched", "export_manifest", "verdict_regressions"]
)
def test_large_table_strategies_match_reference_sql(spark, awkward, set_conf, name):
    set_conf(NO_BROADCAST)
    assert_same_table(
        catalogue()[name](spark, awkward), run_sql(awkward, build_statement(name))
    )


def test_report_stays_in_jvm_and_does_not_force_broadcast(
    spark, sample, set_conf, plan
):
    set_conf(NO_BROADCAST)
    plan_text = plan(reports.enriched_facts(Instance.open(spark, sample)))
    assert not re.search("Python|Arrow|Broadcast|Cartesian|SinglePartition", plan_text)


def test_essential_report_prunes_json_columns(spark, sample, plan):
    plan_text = plan(
        reports.essential_report(Instance.open(spark, sample)), "formatted"
    )
    assert not re.search(
        "provided_values|compliance_rates|log_data|sections", plan_text
    )


def test_scan_id_filter_is_pushed_down_to_parquet(spark, sample, plan):
    filtered_instance = selection.select_scans(Instance.open(spark, sample), [1, 2])
    assert "In(id, [1,2])" in plan(
        reports.essential_report(filtered_instance), "formatted"
    )


def test_file_availability_reads_content_only_with_null_filter_pushdown(
    spark, sample, plan
):
    plan_text = plan(
        files.file_availability(Instance.open(spark, sample).image_files), "formatted"
    )
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*content", plan_text
    )
    assert "IsNull(content)" in pushed_filters


def plan_moves_image_content(df) -> bool:
    """Return whether any shuffle, broadcast or sort in the physical plan includes `content`."""

    def moves_content(node) -> bool:
        children = (
            node.children().apply(index) for index in range(node.children().size())
        )
        is_match = (
            re.search("Exchange|^Sort$", node.nodeName())
            and "content" in node.schema().simpleString()
        )
        return bool(is_match) or any(map(moves_content, children))

    root = df._jdf.queryExecution().executedPlan()
    return moves_content(
        root.executedPlan() if root.nodeName() == "AdaptiveSparkPlan" else root
    )


@pytest.fixture
def written(monkeypatch):
    """Record every DataFrame written to Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


@pytest.fixture
def scattered(spark, tmp_path):
    """Return an instance of 60 scans with images spread round-robin over six Parquet files, so ID ranges overlap."""
    ids = range(1, 61)
    source_dir = tmp_path / "source"
    rows_by_table = {
        "scans": [{"id": key, "provided_values": "{}"} for key in ids],
        "scan_files": [{"scan_id": key, "file_id": 100 * key} for key in ids],
    }
    for name in set(TABLES) - {"image_files"}:
        write_rows(source_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    for part in range(6):
        images = [
            {"file_id": 100 * key, "content": b"photo %d" % key} for key in ids[part::6]
        ]
        write_rows(
            source_dir / "image_files.parquet" / f"part {part}.parquet",
            "image_files",
            images,
        )
    return Instance.open(spark, str(source_dir))


@pytest.mark.usefixtures("as_if_large")
def test_each_request_slice_fits_broadcast_limit_and_reads_only_its_files(
    scattered, monkeypatch
):
    monkeypatch.setattr(files, "SLICE_BYTES", 500)
    slices = list(
        files.plan_image_broadcasts(
            materialize(scattered.scan_files, "wanted"), scattered.image_files
        )
    )
    assert sum(requests_df.count() for _, requests_df in slices) == 60
    assert all(
        sizes.broadcast_size(requests_df) <= 500 and images_df.count() <= 20
        for images_df, requests_df in slices
    )


@pytest.mark.usefixtures("as_if_large")
def test_slices_are_hashed_sequentially_and_read_only_their_requests(
    scattered, monkeypatch, plan, written
):
    monkeypatch.setattr(files, "SLICE_BYTES", 600)
    digests_df = files.content_digests(
        scattered.file_store, materialize(scattered.scan_files.select("file_id"), "ids")
    )

    hash_plans = [
        plan_text
        for df in [*written, digests_df]
        if "sha2(" in (plan_text := plan(df, "formatted"))
    ]
    assert len(hash_plans) > 1 and digests_df.count() == 60
    for plan_text in hash_plans:
        (pushed_filters,) = re.findall(
            r"PushedFilters: (.*)\nReadSchema: .*_place", plan_text
        )
        assert (
            "GreaterThanOrEqual(_place," in pushed_filters
            and "LessThanOrEqual(_place," in pushed_filters
        )


def photo_sha256(number: int) -> str:
    return hashlib.sha256(b"photo %d" % number).hexdigest()


@pytest.mark.parametrize("name", ["copy_eligibility", "export_manifest"])
def test_typical_request_payloads_are_read_once(
    spark, sample, plan, written, monkeypatch, name
):
    df_class, counted_dfs = type(spark.range(0)), []
    monkeypatch.setattr(
        df_class,
        "count",
        lambda df, count=df_class.count: counted_dfs.append(df) or count(df),
    )
    result_df = catalogue()[name](spark, sample)
    plans = "".join(plan(df, "formatted") for df in [*written, *counted_dfs, result_df])
    assert len(re.findall("ReadSchema: .*provided_values", plans)) == 1
