"""Scalability tests: skewed keys are split, scans are pruned, and execution stays in the JVM."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import awkward
from tests.support import TABLE_JOBS, day, collect_sorted_rows, get_sample_tables_dir
from tillbook import jobs
from tillbook.jobs.inputs import read_valid_sales
from tillbook.operators import promotions, turnover
from tillbook.plans import workspace
from tillbook.plans.joins import skew_join
from tillbook.plans.windows import SlicedWindow, top_k
from tillbook.sinks.output import Audience, Output, Report
from tillbook.sources import exports, sales_files
from tillbook.sources.folders import list_files
from tillbook.sources.tables import read_promotions, read_shops

# Simulate terabyte-scale behaviour on a few megabytes: disable broadcast joins and lower partition size thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count("value"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    configure(LARGE_DATA_CONF)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997)
    value = F.nullif(F.xxhash64("id"), F.lit(0))
    return spark.range(0, 150_000, 1, 16).select(
        key.alias("shop_id"), value.alias("value")
    )


def test_skew_join_splits_hot_key_unlike_standard_join(skewed):
    counts_df = skewed.groupBy("shop_id").count()
    assert max_partition_share(skewed.join(counts_df, "shop_id")) > 1 / 3
    assert max_partition_share(skew_join(skewed, counts_df, ["shop_id"])) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    join_keys = [(1, "a"), (1, "a"), (1, None), (None, None)]
    df = spark.createDataFrame(
        [(*key, 0) for key in [*join_keys, (2, "b")]], "k long, t string, x long"
    )
    lookup_df = spark.createDataFrame(
        [(*key, n) for n, key in enumerate(join_keys)], "k long, t string, y long"
    )
    assert collect_sorted_rows(
        skew_join(df, lookup_df, ["k", "t"], how)
    ) == collect_sorted_rows(df.join(lookup_df, ["k", "t"], how))


def test_sliced_window_splits_skewed_group_across_tasks(skewed):
    window = SlicedWindow(["shop_id"], ["value"])
    ranked_df = window.running_sums(window.slice(skewed), rank=F.lit(1))
    assert max_partition_share(ranked_df.filter("rank > 0")) < 0.2


def test_skewed_shop_partition_is_written_in_parallel(spark, skewed, tmp_path):
    df = skewed.filter("shop_id < 20").withColumn("company", F.lit("North"))
    Output.at(spark, tmp_path).publish(Report("lines", [Audience.SHOPS], ["value"]), df)
    assert len(list(tmp_path.glob("shops/lines/*/for_shop=0/*.parquet"))) >= 8


def test_large_csv_file_is_parsed_in_parallel(spark, tmp_path):
    lines = (f"1,{ean},1,23,3,6.15,5,2024-01-02" for ean in range(60_000))
    (tmp_path / "large.csv").write_text("\n".join([awkward.HEADER, *lines]))
    folder, block_bytes = str(tmp_path), 128 * 1024
    sales_records_df = sales_files.read_folder_records(
        list_files(spark, folder), folder, block_bytes
    )
    for records_df in (
        sales_records_df,
        exports.read_export_lines(spark, folder, block_bytes),
    ):
        with workspace.cached(records_df):
            assert max_partition_share(records_df.withColumn("value", F.lit(1))) < 0.2


@pytest.mark.parametrize(
    "report",
    [promotions.coverage, promotions.price_compliance, promotions.shop_scorecard],
)
def test_promotion_reports_read_each_sales_line_once(spark, report):
    tables_dir = get_sample_tables_dir("sf0.001")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    valid_df = read_valid_sales(spark, tables_dir, 10_000)
    instrumented_df = valid_df.mapInArrow(count_rows, valid_df.schema)
    assert report(
        instrumented_df,
        read_shops(spark, tables_dir),
        read_promotions(spark, tables_dir),
    ).collect()
    assert rows_read.value == valid_df.count()


def test_sliced_window_matches_standard_window(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    df = spark.range(400).withColumns(
        {"group": F.least(F.col("id") % 9, F.lit(3)), "value": F.hash("id") % 5}
    )
    order_by = [F.desc("value"), "id"]
    predicate = "value <> 0 AND id % 4 <> 0"
    window = SlicedWindow(["group"], order_by)
    sliced_df = window.running_sums(
        window.slice(df).filter(predicate), total=F.col("value")
    )
    sliced_df = window.with_next(
        window.with_previous(sliced_df, "before", F.col("id")), "after", F.col("id")
    )
    standard_window = Window.partitionBy("group").orderBy(*order_by)
    sum_cols = F.sum("value").over(standard_window), F.sum("value").over(
        Window.partitionBy("group")
    )
    expected_df = df.filter(predicate).select(
        "id",
        *sum_cols,
        F.lag("id").over(standard_window),
        F.lead("id").over(standard_window),
    )
    assert collect_sorted_rows(
        sliced_df, "id", "total", "total_all", "before", "after"
    ) == collect_sorted_rows(expected_df)


def test_top_k_is_unchanged_above_window_group_limit_threshold(spark, configure):
    df = spark.range(60).select(
        (F.col("id") % 2).alias("group"), "id", (F.col("id") % 7).alias("value")
    )
    expected = collect_sorted_rows(top_k(df, ["group"], ["value", "id"], 9))
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "5"})
    assert collect_sorted_rows(top_k(df, ["group"], ["value", "id"], 9)) == expected


@pytest.mark.parametrize("job", [jobs.monthly_rankings, jobs.top_products])
def test_rankings_apply_window_group_limit_before_shuffle(spark, job):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(job(spark, get_sample_tables_dir("sf0.001"))),
    )


@pytest.mark.parametrize(
    "name",
    [
        "completeness_matrix",
        "promo_window_sales",
        "assortment_gaps",
        "network_size_by_month",
        "reporting_gaps",
    ],
)
def test_densification_avoids_cross_joins_and_python_udfs(spark, name):
    plan = get_executed_plan(TABLE_JOBS[name](spark, get_sample_tables_dir("sf0.001")))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


def test_completeness_pivot_plan_has_no_exchange(spark):
    assert "Exchange" not in get_executed_plan(
        jobs.completeness_pivot(spark, get_sample_tables_dir("sf0.001"))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    tables_dir = get_sample_tables_dir("sf0.001")
    expected_schema = "shop_id:bigint,quantity:double,unit_gross:double,unit_net:double,sale_date:date"
    assert f"ReadSchema: struct<{expected_schema}>" in get_executed_plan(
        jobs.monthly_rankings(spark, tables_dir)
    )
    after_january_df = turnover.aggregate_by_run(
        read_valid_sales(spark, tables_dir, 10_000), [day(1, 2), day(1, 3)]
    )
    assert "GreaterThanOrEqual(received_at,2024-02-01T00:00)" in get_executed_plan(
        after_january_df
    )


def make_mock_session(master, **conf):
    """Return a mock SparkSession and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_requires_shared_checkpoint_dir():
    session, checkpoint_dirs = make_mock_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.new_scratch_path(session, "test").startswith(
        "hdfs:///shared/"
    ) and checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_mock_session("yarn")[0])
