"""The output folder of a job: reports organized by audience, and plain tables.

    headquarters/<report>/
    companies/<report>/for_company=<name>/[for_shop=<id>/][section=<section>/]
    shops/<report>/for_company=<name>/for_shop=<id>/[section=<section>/]
    packs/for_company=<name>/part=<report>/[for_shop=<id>/][section=<section>/]
    tables/<table>/
    quarantine/<input>/

Each write overwrites the whole report or table, so a rerun leaves no stale files from an earlier or failed run.
"""

import logging
import re
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillbook import files
from tillbook.plans.repeats import expand_repeats
from tillbook.plans.workspace import new_scratch_path
from tillbook.session import tuned_for_small_files
from tillbook.sinks import shop_files
from tillbook.sinks.stored_table import MergeFunction, StoredTable, keeping_all

log = logging.getLogger(__name__)

# Non-ASCII Polish letters and their ASCII replacements in folder names.
_ACCENTED = "ąćęłńóśźżĄĆĘŁŃÓŚŹŻ"
_UNACCENTED = "acelnoszzACELNOSZZ"
_NOT_IN_NAMES = "[^A-Za-z0-9]+"
_NAME_LENGTH = 60
_NO_COMPANY = "unassigned"

# Spark splits oversized partitions, and each split adds a file per shop in the partition. Small ones are coalesced.
_MIN_SHOP_PARTITIONS = 200

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class Audience(Enum):
    """The recipients of a report copy, defined by a top-level folder and the partition columns."""

    HEADQUARTERS = ("headquarters", ())
    HEADQUARTERS_BY_COMPANY = ("headquarters", ("for_company",))
    COMPANIES = ("companies", ("for_company",))
    COMPANIES_BY_SHOP = ("companies", ("for_company", "for_shop"))
    SHOPS = ("shops", ("for_company", "for_shop"))

    def __init__(self, folder: str, levels: tuple[str, ...]):
        self.folder = folder
        self.levels = levels


@dataclass(frozen=True)
class Report:
    """The output configuration of a report."""

    name: str
    audiences: Sequence[Audience]
    order_by: Sequence[str]
    labels: Mapping[str, str] = field(default_factory=dict)
    section: str | None = None
    """An extra column to partition by, below the audience's partition columns."""
    addressee: str | None = None
    """A column that identifies the recipient shop in place of `shop_id`, and is dropped from the output."""
    company_labels: Mapping[str, str] | None = None
    """The column headers for the companies' copy, if they differ from headquarters'."""
    spread_by: Sequence[str] = ()
    """Extra shuffle keys that distribute a large output partition across multiple tasks and files."""

    def labels_for(self, audience: Audience) -> dict[str, str]:
        """Return the column headers for an audience's copy."""
        use_company_labels = (
            self.company_labels and audience.folder == Audience.COMPANIES.folder
        )
        return dict(self.company_labels if use_company_labels else self.labels)


def company_folder(company: Column) -> Column:
    """Build a readable, filesystem-safe folder name that is unique to each company.

    The hash suffix distinguishes names that differ only in case, accents, spaces or punctuation.
    """
    slug = F.regexp_replace(
        F.translate(company, _ACCENTED, _UNACCENTED), _NOT_IN_NAMES, "-"
    )
    name = F.concat(
        F.left(slug, F.lit(_NAME_LENGTH)),
        F.lit("-"),
        F.lower(F.hex(F.xxhash64(company))),
    )
    return F.coalesce(name, F.lit(_NO_COMPANY))


def _deferred_company_folder(
    company: Column,
) -> tuple[Column, Callable[[bytes | None], str]]:
    """Split `company_folder` into a cheap per-row key and a formatter that runs once per folder."""

    def format_folder_name(key: bytes | None) -> str:
        if key is None:
            return _NO_COMPANY
        digest, _, name = key.decode(errors="replace").partition(" ")
        slug = re.sub(
            _NOT_IN_NAMES, "-", name.translate(str.maketrans(_ACCENTED, _UNACCENTED))
        )
        return f"{slug[:_NAME_LENGTH]}-{digest.lower()}"

    return (
        F.concat(F.hex(F.xxhash64(company)), F.lit(" "), company).cast("binary"),
        format_folder_name,
    )


def _get_partition_columns(report: Report, audience: Audience) -> dict[str, Column]:
    """Map each partition column of an audience's copy to the expression that computes it."""
    expressions = {
        "for_company": company_folder(F.col("company")),
        "for_shop": F.col(report.addressee or "shop_id"),
    }
    section_cols = {"section": F.col(report.section)} if report.section else {}
    return {level: expressions[level] for level in audience.levels} | section_cols


def _get_pack_audience(report: Report) -> Audience:
    return next(
        audience
        for audience in report.audiences
        if audience.folder != Audience.HEADQUARTERS.folder
    )


def _rename_fields(schema: StructType, labels: Mapping[str, str]) -> StructType:
    return StructType(
        [StructField(labels.get(c.name, c.name), c.dataType) for c in schema]
    )


def _select_fields(schema: StructType, only: Container[str] | None) -> StructType:
    return StructType([c for c in schema if only is None or c.name in only])


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Output:
    """An output folder. Reports are written as `file_format`, 'parquet' or 'csv'; tables as Parquet."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def __post_init__(self):
        if self.file_format not in _FORMAT_OPTIONS:
            raise ValueError(
                f"Reports are written as {' or '.join(_FORMAT_OPTIONS)}, not {self.file_format}"
            )

    @classmethod
    def at(
        cls, spark: SparkSession, output_dir: str | None, file_format: str = "parquet"
    ) -> "Output":
        """Create an output rooted at `output_dir`, defaulting to a new scratch path in the shared folder."""
        return cls(
            spark, str(output_dir or new_scratch_path(spark, "output")), file_format
        )

    def path(self, *parts: str) -> str:
        """Return a path under the output root."""
        return files.join(self.root, *parts)

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table for downstream jobs and read it back.

        A name such as 'lines/batch=7' overwrites a single partition, which allows idempotent appends.
        """
        return self._write_parquet(self.path("tables", name), rows)

    def read_table(self, name: str, schema: StructType) -> DataFrame:
        """Read all partitions of a table, or return an empty DataFrame if it does not exist yet."""
        path = self.path("tables", name)
        paths = [files.escape_glob(path)] if files.is_folder(self.spark, path) else []
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def stored_table(
        self, name: str, schema: StructType, merge: MergeFunction = keeping_all
    ) -> StoredTable:
        """Return a table that is updated incrementally across runs."""
        return StoredTable(self.spark, self.path("tables", name), schema, merge)

    def quarantine(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rejected input rows to the quarantine folder and read them back."""
        return self._write_parquet(
            self.path("quarantine", name), rows.hint("rebalance")
        )

    def publish(
        self,
        report: Report,
        rows: DataFrame,
        watch: Callable[[DataFrame], DataFrame] = _identity,
    ) -> DataFrame:
        """Write every audience's copy of a report and return its rows.

        The report is computed once; further copies and the result are read from the first. A report
        partitioned by shop is not read back, since listing all its partitions would slow the job. `watch`
        is applied to the first copy's rows in the same tasks that write them, and may add an observation.
        Rows with a repeat count are expanded before being written, passed to `watch` or returned.
        """
        first_audience, *other_audiences = report.audiences
        self._write_copy(report, first_audience, rows, watch)
        if "for_shop" not in first_audience.levels:
            rows = self.read_report(report, expand_repeats(rows).schema)
        for audience in other_audiences:
            self._write_copy(report, audience, rows, _identity)
        return expand_repeats(rows)

    def read_report(
        self,
        report: Report,
        schema: StructType,
        audience: Audience | None = None,
        only: Container[str] | None = None,
    ) -> DataFrame:
        """Read a report copy (by default the first) with `schema`, optionally limited to the columns in `only`."""
        audience = audience or report.audiences[0]
        read_schema = _select_fields(schema, only)
        path = self.path(audience.folder, report.name)
        if self._is_opened_by_tasks(audience) and (
            company_folders := self._company_folders(path)
        ):
            return self._read_by_tasks(report, audience, read_schema, company_folders)
        return self._read(report, audience, schema, [path]).drop(
            *set(schema.names) - set(read_schema.names)
        )

    def start_packs(self, report: Report, rows: DataFrame) -> None:
        """Overwrite all packs (one folder per company) with new ones containing only this report."""
        self._pack_writer(report, rows).save(
            self.path("packs"), partitionOverwriteMode="static"
        )

    def add_to_packs(self, report: Report, rows: DataFrame) -> None:
        """Add a report to the packs, dropping rows with a null company. Reports may be added concurrently."""
        self._pack_writer(report, rows).save(
            self.path("packs"), partitionOverwriteMode="dynamic"
        )

    def read_packed(
        self, report: Report, schema: StructType, only: Container[str] | None = None
    ) -> DataFrame:
        """Read a report from all packs with the column names of `schema`, optionally limited to those in `only`."""
        audience = _get_pack_audience(report)
        read_schema = _select_fields(schema, only)
        folders = (
            files.join(pack, f"part={report.name}")
            for pack in self._company_folders(self.path("packs"))
        )
        existing_folders = [
            folder for folder in folders if files.is_folder(self.spark, folder)
        ]
        if self._is_opened_by_tasks(audience):
            return self._read_by_tasks(report, audience, read_schema, existing_folders)
        return self._read(report, audience, schema, existing_folders).drop(
            *set(schema.names) - set(read_schema.names)
        )

    def _company_folders(self, path: str) -> list[str]:
        names = files.list_names(self.spark, path)
        return [
            files.join(path, name) for name in names if name.startswith("for_company=")
        ]

    def _read_by_tasks(
        self, report: Report, audience: Audience, schema: StructType, folders: list[str]
    ) -> DataFrame:
        file_schema = _rename_fields(schema, report.labels_for(audience))
        return shop_files.read_on_executors(
            self.spark, folders, file_schema, self.file_format
        ).toDF(*schema.names)

    def _read(
        self, report: Report, audience: Audience, schema: StructType, folders: list[str]
    ) -> DataFrame:
        reader = (
            self.spark.read.format(self.file_format)
            .schema(_rename_fields(schema, report.labels_for(audience)))
            .options(recursiveFileLookup="true", **_FORMAT_OPTIONS[self.file_format])
            # A non-default null marker lets the CSV reader distinguish an empty field from a quoted empty string.
            .option("nullValue", "\0")
        )
        with tuned_for_small_files(self.spark):
            return reader.load([files.escape_glob(folder) for folder in folders]).toDF(
                *schema.names
            )

    def _write_parquet(self, path: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(path)
        log.info("Wrote %s", path)
        return self.spark.read.schema(rows.schema).parquet(files.escape_glob(path))

    def _write_copy(
        self,
        report: Report,
        audience: Audience,
        rows: DataFrame,
        watch: Callable[[DataFrame], DataFrame],
    ) -> None:
        path = self.path(audience.folder, report.name)
        writer = self._writer(
            report,
            audience,
            rows,
            path,
            _get_partition_columns(report, audience),
            watch,
        )
        with tuned_for_small_files(self.spark):
            writer.save(path, partitionOverwriteMode="static")
        log.info("Wrote %s", path)

    def _pack_writer(self, report: Report, rows: DataFrame) -> DataFrameWriter:
        audience = _get_pack_audience(report)
        audience_cols = _get_partition_columns(report, audience)
        partition_cols = {
            "for_company": audience_cols.pop("for_company"),
            "part": F.lit(report.name),
            **audience_cols,
        }
        company_rows = rows.filter(F.col("company").isNotNull())
        return self._writer(
            report,
            audience,
            company_rows,
            self.path("packs"),
            partition_cols,
            _identity,
        )

    def _writer(
        self,
        report: Report,
        audience: Audience,
        rows: DataFrame,
        path: str,
        partition_cols: dict[str, Column],
        watch: Callable[[DataFrame], DataFrame],
    ) -> DataFrameWriter:
        source_cols = {
            "for_company": "company",
            "for_shop": report.addressee or "shop_id",
        }
        partitioning = [
            *(source_cols[level] for level in audience.levels),
            *report.spread_by,
        ]
        if "for_shop" in audience.levels:
            partitioning.insert(
                0,
                max(
                    int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                    _MIN_SHOP_PARTITIONS,
                ),
            )
        options = _FORMAT_OPTIONS[self.file_format]
        use_direct_write = self._is_opened_by_tasks(audience)
        sort_cols = list(partition_cols)
        if use_direct_write:
            partition_cols = partition_cols | {"for_company": F.col("company")}
            # Only Spark's writer needs rows in partition column order. Sorting by shop ID first is faster.
            sort_cols.sort(key=lambda level: level != "for_shop")
        if not use_direct_write or watch is not _identity:
            rows = expand_repeats(rows)
        output_df = (
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            watch(rows.hint("rebalance", *partitioning))
            .withColumns(partition_cols)
            .sortWithinPartitions(*sort_cols, *report.order_by)
            .drop(*filter(None, [report.addressee]))
            .withColumnsRenamed(report.labels_for(audience))
        )
        if use_direct_write:
            formatters = dict.fromkeys(partition_cols, lambda value: value)
            company_key, formatters["for_company"] = _deferred_company_folder(
                F.col("for_company")
            )
            keyed_df = output_df.withColumn("for_company", company_key)
            output_df = shop_files.written_by_tasks(
                keyed_df, path, formatters, self.file_format, options
            )
        return (
            output_df.write.format(self.file_format)
            .mode("overwrite")
            .options(**options)
            .partitionBy(*partition_cols)
        )

    def _is_opened_by_tasks(self, audience: Audience) -> bool:
        return "for_shop" in audience.levels and shop_files.is_mounted(
            self.spark, self.root
        )
