"""Tests that stateful jobs produce the same result regardless of input batching or point of failure."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.support import (
    TABLE_JOBS,
    assert_matches_definition,
    day,
    edit,
    read_output,
    collect_sorted_rows,
    make_sale,
    shop,
    write_rows,
    write_tables,
)
from tillbook import files, jobs, schemas, streaming
from tillbook.errors import DataQualityError
from tillbook.jobs.updates import read_restated_turnover
from tillbook.operators import corrections
from tillbook.sinks.output import Output
from tillbook.sources.archive import unpack_files
from tillbook.sources.tables import read_sales, read_sales_archive

TABLE_UPDATE_JOBS = [
    "merge_resent_sales",
    "turnover_restatements",
    "incremental_turnover",
    "registry_upsert",
]
LINE_STREAM_JOBS = [
    name
    for name in TABLE_JOBS
    if name.startswith("stream_") and name != "stream_sales_files"
]


@contextmanager
def stopped(owner, step: str, at_call: int, after: bool):
    """Inject a failure just before or after the nth call to a function, and assert that the block raises it."""
    original, calls = getattr(owner, step), []

    def inject_failure(*args):
        calls.append(args)
        result = original(*args) if len(calls) != at_call or after else None
        if len(calls) == at_call:
            raise RuntimeError("power cut")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(owner, step, inject_failure)
        yield


@pytest.mark.parametrize("name", TABLE_UPDATE_JOBS)
def test_interrupted_update_completes_on_next_run(
    spark, awkward_tables, tmp_path, name
):
    with stopped(files, "create_text", at_call=2, after=False):
        TABLE_JOBS[name](spark, awkward_tables, tmp_path)
    assert_matches_definition(
        TABLE_JOBS[name](spark, awkward_tables, tmp_path), name, awkward_tables
    )


@pytest.mark.parametrize("name", [*TABLE_UPDATE_JOBS, "stream_sales_files"])
def test_rerun_is_idempotent(spark, awkward_tables, tmp_path, name):
    TABLE_JOBS[name](spark, awkward_tables, tmp_path)
    assert_matches_definition(
        TABLE_JOBS[name](spark, awkward_tables, tmp_path), name, awkward_tables
    )


def test_restated_turnover_matches_merged_sales_and_log_is_persisted(
    spark, awkward_tables, tmp_path
):
    log_rows = collect_sorted_rows(
        jobs.turnover_restatements(spark, awkward_tables, tmp_path)
    )
    assert (
        collect_sorted_rows(read_output(spark, tmp_path, "tables/restatement_log"))
        == log_rows
    )
    expected_df = corrections.aggregate_gross_and_net(
        jobs.merge_resent_sales(spark, awkward_tables)
    )
    assert collect_sorted_rows(
        read_restated_turnover(spark, tmp_path)
    ) == collect_sorted_rows(expected_df)


def count_stored_rows(output_dir):
    """Count all rows ever written to the stored tables under an output directory."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in output_dir.glob("tables/**/data/*/*.parquet")
    )


@pytest.mark.parametrize("name, most_rows", list(zip(TABLE_UPDATE_JOBS, [4, 4, 3, 1])))
def test_incremental_run_ingests_new_data_and_writes_only_changes(
    spark, tmp_path, name, most_rows
):
    february = datetime(2024, 2, 5)
    march = datetime(2024, 3, 5)
    rows_by_table = {
        "shops": [shop(shop_id) for shop_id in range(50)],
        "shop_sales": [make_sale(shop_id) for shop_id in range(50)]
        + [make_sale(1, received_at=february)],
        "resent_sales": [make_sale(2, unit_net=7.0), make_sale(60, unit_net=8.0)],
        "shop_updates": [edit(1, february, 1, tills=2)],
    }
    TABLE_JOBS[name](
        spark, write_tables(tmp_path / "before", **rows_by_table), tmp_path
    )
    initial_row_count = count_stored_rows(tmp_path)
    rows_by_table["shop_sales"] += [
        make_sale(1, received_at=february),
        make_sale(3, received_at=march),
        make_sale(60, received_at=march),
    ]
    rows_by_table["resent_sales"].append(make_sale(4, unit_net=9.0))
    rows_by_table["shop_updates"].append(edit(2, march, 2, removed=True))
    tables_dir = write_tables(tmp_path / "after", **rows_by_table)
    assert_matches_definition(
        TABLE_JOBS[name](spark, tables_dir, tmp_path), name, tables_dir
    )
    assert count_stored_rows(tmp_path) - initial_row_count <= most_rows


def test_rejects_delivery_modified_after_ingestion(spark, tmp_path):
    jobs.merge_resent_sales(
        spark, write_tables(tmp_path / "a", shop_sales=[make_sale(1)]), tmp_path
    )
    with pytest.raises(DataQualityError, match="1.csv"):
        jobs.merge_resent_sales(
            spark,
            write_tables(tmp_path / "b", shop_sales=[make_sale(1, quantity=2.0)]),
            tmp_path,
        )


def test_quarantines_corrections_with_null_sale_date(spark, tmp_path):
    undated_sale = make_sale(1, sale_date=None)
    tables_dir = write_tables(
        tmp_path, shop_sales=[undated_sale], resent_sales=[undated_sale | {"ean": "5"}]
    )
    assert collect_sorted_rows(
        jobs.merge_resent_sales(spark, tables_dir, tmp_path / "out"), "ean"
    ) == [("17",)]
    quarantined_df = read_output(spark, tmp_path, "out/quarantine/resent_sales")
    assert collect_sorted_rows(quarantined_df, "ean", "reason") == [
        ("5", "missing_sale_date")
    ]


def test_reprocesses_month_with_late_arriving_lines(spark, tmp_path):
    lines = []
    for run_number, month in enumerate([1, 2, 1], start=1):
        lines.append(make_sale(1, received_at=datetime(2024, month, 8 + run_number)))
        totals_df = jobs.incremental_turnover(
            spark, write_tables(tmp_path / str(run_number), shop_sales=lines), tmp_path
        )
    assert collect_sorted_rows(
        totals_df, "lines", "net_total", "first_run", "last_run"
    ) == [(3, 15.0, day(1), day(1, 2))]


def test_stale_updates_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, tmp_path
):
    older_ts = datetime(2024, 1, 1)
    newer_ts = datetime(2024, 2, 1)
    update_batches = [
        [edit(1, newer_ts, 1, company="New"), edit(2, newer_ts, 2, removed=True)],
        [
            edit(3, older_ts, 1, company="Stale"),
            edit(4, older_ts, 2),
            edit(5, older_ts, 4),
        ],
    ]
    for batch_id, updates in enumerate(update_batches):
        tables_dir = write_tables(
            tmp_path / str(batch_id),
            shops=[shop(1), shop(2), shop(3)],
            shop_updates=updates,
        )
        registry_df = jobs.registry_upsert(spark, tables_dir, tmp_path)
    assert collect_sorted_rows(registry_df, "shop_id", "company") == [
        (1, "New"),
        (3, "North"),
        (4, "North"),
    ]


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes the next `count` of four shuffled sales files and returns the tables directory."""
    rows_by_table = awkward.generate_tables(seed=2)
    sales = random.Random(0).sample(
        rows_by_table["shop_sales"], len(rows_by_table.pop("shop_sales"))
    )
    for table, rows in rows_by_table.items():
        write_rows(tmp_path / f"in/{table}.parquet", table, rows)
    part_ids = iter(range(4))

    def write_next_parts(count):
        for _ in range(count):
            part_id = next(part_ids)
            write_rows(
                tmp_path / f"in/shop_sales.parquet/{part_id}.parquet",
                "shop_sales",
                sales[part_id::4],
            )
        return str(tmp_path / "in")

    return write_next_parts


@pytest.mark.parametrize("name", LINE_STREAM_JOBS)
def test_restarted_stream_reads_new_files_regardless_of_modification_time(
    spark, deliver, tmp_path, name
):
    TABLE_JOBS[name](spark, deliver(2), tmp_path, files_per_batch=1)
    tables_dir = deliver(2)
    month_ago_ts = time.time() - timedelta(days=30).total_seconds()
    os.utime(f"{tables_dir}/shop_sales.parquet/3.parquet", (month_ago_ts, month_ago_ts))
    assert_matches_definition(
        TABLE_JOBS[name](spark, tables_dir, tmp_path), name, tables_dir
    )


@pytest.mark.parametrize(
    "name", ["stream_daily_turnover", "stream_weekly_close", "stream_silent_shops"]
)
def test_single_line_batch_writes_one_row(spark, tmp_path, name):
    write_rows(tmp_path / "shops.parquet", "shops", map(shop, range(50)))
    initial_lines = [
        make_sale(shop_id, received_at=datetime(2024, month, 8))
        for shop_id in range(50)
        for month in (1, 2)
    ]
    row_counts = []
    for batch_id, lines in enumerate(
        [initial_lines, [make_sale(1, received_at=datetime(2024, 2, 9))]]
    ):
        write_rows(
            tmp_path / f"shop_sales.parquet/{batch_id}.parquet", "shop_sales", lines
        )
        TABLE_JOBS[name](spark, str(tmp_path), tmp_path)
        row_counts.append(count_stored_rows(tmp_path))
    assert row_counts[1] - row_counts[0] == 1


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize(
    "name", ["stream_daily_turnover", "stream_weekly_close", "stream_silent_shops"]
)
def test_interrupted_micro_batch_is_applied_exactly_once(
    spark, deliver, tmp_path, name, after
):
    tables_dir = deliver(4)
    with stopped(files, "create_text", at_call=2, after=after):
        TABLE_JOBS[name](spark, tables_dir, tmp_path, files_per_batch=2)
    assert_matches_definition(
        TABLE_JOBS[name](spark, tables_dir, tmp_path), name, tables_dir
    )


def test_anomaly_split_writes_each_line_exactly_once(spark, deliver, tmp_path):
    for count in (1, 3):
        tables_dir = deliver(count)
        streaming.stream_anomaly_split(spark, tables_dir, tmp_path, files_per_batch=2)
    output = Output.at(spark, tmp_path)
    valid_df, anomalies_df = (
        output.read_table(name, schemas.DELIVERED_LINE_SCHEMA)
        for name in ("valid_lines", "anomalies")
    )
    assert collect_sorted_rows(
        valid_df.unionByName(anomalies_df)
    ) == collect_sorted_rows(read_sales(spark, tables_dir))


def test_late_lines_table_reconciles_with_weekly_late_totals(spark, deliver, tmp_path):
    weekly_pdf = streaming.stream_weekly_close(
        spark, deliver(4), tmp_path, files_per_batch=3
    ).toPandas()
    late_pdf = read_output(spark, tmp_path, "tables/late_lines").toPandas()
    assert len(
        late_pdf
    ) == weekly_pdf.late_lines.sum() > 0 and late_pdf.net_total.sum() == pytest.approx(
        weekly_pdf.late_net.sum()
    )


def test_inactivity_alert_is_raised_closed_and_retracted(spark, tmp_path):
    start = datetime(2024, 3, 25)
    ten_days = timedelta(hours=240)
    one_microsecond = timedelta(microseconds=1)
    steps = [
        ({1: start, 2: start + ten_days}, []),
        ({2: start + ten_days + one_microsecond}, [(1, start, None)]),
        ({1: start + 2 * ten_days}, [(1, start, start + 2 * ten_days)]),
        ({1: start + ten_days}, []),
    ]
    for batch_id, (arrivals, expected_alerts) in enumerate(steps):
        lines = [
            make_sale(shop_id, received_at=received_at)
            for shop_id, received_at in arrivals.items()
        ]
        write_rows(
            tmp_path / f"shop_sales.parquet/{batch_id}.parquet", "shop_sales", lines
        )
        assert (
            collect_sorted_rows(
                streaming.stream_silent_shops(spark, str(tmp_path), tmp_path / "out")
            )
            == expected_alerts
        )


def test_stream_with_trigger_interval_runs_until_stopped(spark, deliver, tmp_path):
    tables_dir = deliver(1)
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            streaming.stream_daily_turnover,
            spark,
            tables_dir,
            tmp_path,
            interval="1 second",
        )
        while not (spark.streams.active or stream_future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            deliver(3)
            query.processAllAvailable()
            query.stop()
    assert_matches_definition(
        stream_future.result(), "stream_daily_turnover", tables_dir
    )


def test_folder_watcher_ingests_skipped_files_while_stream_runs(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            streaming.watch_sales_folder,
            spark,
            f"{tmp_path}/drop",
            tmp_path,
            interval="1 second",
        )
        while len(spark.streams.active) < 2 and not stream_future.done():
            time.sleep(0.1)
        for name in ("a.csv", "_b.csv"):
            (tmp_path / "draft").write_text(
                f"{awkward.HEADER}\n1,17,1,23,3,6.15,5,2024-01-02"
            )
            (tmp_path / "draft").replace(tmp_path / "drop" / name)
        commits = [
            "tables/swept_files/commits/000000000_update.json",
            "progress/streamed_lines/commits/0",
        ]
        deadline = time.monotonic() + 120
        while (
            not all((tmp_path / commit).exists() for commit in commits)
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    assert collect_sorted_rows(stream_future.result(), "files", "lines") == [(2, 2)]


def test_streaming_ingestion_matches_batch_load_after_failure(
    spark, awkward_tables, tmp_path
):
    archive_df = read_sales_archive(spark, awkward_tables)
    landing_dir = str(tmp_path / "drop")
    unpack_files(archive_df.where("file_name < 'm'"), landing_dir)
    with stopped(Output, "write_table", at_call=2, after=True):
        streaming.watch_sales_folder(spark, landing_dir, tmp_path, files_per_batch=4)
    unpack_files(archive_df.where("file_name >= 'm'"), landing_dir)
    streaming.watch_sales_folder(spark, landing_dir, tmp_path, files_per_batch=6)
    batch_df = jobs.load_sales_files(spark, awkward_tables, tmp_path)
    assert collect_sorted_rows(
        Output.at(spark, tmp_path).read_table("streamed_lines", batch_df.schema)
    ) == collect_sorted_rows(batch_df)
    stream_quarantine_df, batch_quarantine_df = (
        read_output(spark, tmp_path, f"quarantine/{name}")
        for name in ("streamed_lines", "shop_sales")
    )
    assert collect_sorted_rows(
        stream_quarantine_df, *batch_quarantine_df.columns
    ) == collect_sorted_rows(batch_quarantine_df)
