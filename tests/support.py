"""Helpers for building test data and comparing results."""

import inspect
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import jobs, schemas, streaming
from tillbook.definitions import load_sql_definition

TABLE_SCHEMAS = {
    "shops": schemas.SHOP_SCHEMA,
    "shop_updates": schemas.SHOP_UPDATE_SCHEMA,
    "shop_sales": schemas.DELIVERED_LINE_SCHEMA,
    "resent_sales": schemas.DELIVERED_LINE_SCHEMA,
    "promotions": schemas.PROMOTION_SCHEMA,
    "sales_files": schemas.ARCHIVED_FILE_SCHEMA,
    "registry_csv": schemas.ARCHIVED_LINE_SCHEMA,
    "promotion_csv": schemas.ARCHIVED_LINE_SCHEMA,
}

_ALL_JOBS = [
    getattr(package, name) for package in (jobs, streaming) for name in package.__all__
]
TABLE_JOBS = {
    job.__name__: job
    for job in _ALL_JOBS
    if "tables_dir" in inspect.signature(job).parameters
}


def get_sample_tables_dir(scale: str) -> str:
    """Return the sample tables directory for a scale factor, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(day_of_month: int, month: int = 1) -> date:
    """Return a date in 2024."""
    return date(2024, month, day_of_month)


def shop(shop_id: int | None, **values) -> dict:
    """Build a valid registry row for an active shop."""
    return {
        "shop_id": shop_id,
        "company": "North",
        "shop_format": "Mini",
        "joined_on": date(2020, 1, 1),
    } | values


def edit(
    change_id: int, changed_at: datetime, shop_id: int, removed: bool = False, **values
) -> dict:
    """Build a registry change record: an upsert, or a delete if `removed` is true."""
    row = {"shop_id": shop_id} if removed else shop(shop_id, **values)
    return row | {"change_id": change_id, "changed_at": changed_at, "removed": removed}


def make_sale(shop_id: int, **values) -> dict:
    """Build a sales line with valid defaults, overridden by `values`."""
    defaults = {
        "shop_id": shop_id,
        "ean": "17",
        "quantity": 1.0,
        "vat_rate": 23.0,
        "unit_cost": 3.0,
        "unit_gross": 6.15,
        "unit_net": 5.0,
        "sale_date": day(2),
        "source_file": f"{shop_id}.csv",
        "received_at": datetime(2024, 1, 8),
    }
    return defaults | values


def make_promotion(**values) -> dict:
    """Build a promotion row that by default covers the `make_sale` product for all of January."""
    defaults = {
        "promo_type": "leaflet",
        "promo_name": "Winter",
        "valid_from": day(1),
        "valid_to": day(31),
        "company": "North",
        "promo_ean": 17,
        "shelf_gross": 6.15,
    }
    return defaults | values


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(rows, TABLE_SCHEMAS[table]), TABLE_SCHEMAS[table]
    )


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Atomically write one Parquet file with the named table's schema, so streams never read a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(rows, TABLE_SCHEMAS[table]), temp_path)
    temp_path.replace(path)


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*(columns or ["*"])).collect())


def read_output(spark: SparkSession, folder: Path, name: str) -> DataFrame:
    """Read a table, such as 'quarantine/shops', from a job's output directory."""
    return spark.read.parquet(str(folder / name))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `tables_dir`."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_matches_definition(result_df: DataFrame, name: str, tables_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as its SQL definition."""
    assert_same_table(
        result_df.toArrow(), run_sql(load_sql_definition(name), tables_dir)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order, with a floating-point tolerance well below a cent."""
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    sort_keys = [(column.name, "ascending") for column in fields_floats_last]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
