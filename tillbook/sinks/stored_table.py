"""A Parquet table with atomic, at-most-once updates whose cost is proportional to the rows they change.

An update writes only its own rows, as a new layer, and then creates one small commit file that lists the
current layers. Until that file exists, readers see the previous snapshot, and a restarted job simply retries the
update. Layers are merged on read. Once enough layers of one generation accumulate, they are compacted into a
single layer of the next, so both the layer count and write amplification grow only logarithmically with the
number of updates. A table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import files
from tillbook.plans.joins import skew_join

log = logging.getLogger(__name__)

LAYERS_PER_GENERATION = 8

MergeFunction = Callable[[DataFrame], DataFrame]


def keeping_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the merge function for append-only tables."""
    return rows


def make_sum_merge(*keys: str) -> MergeFunction:
    """Return a merge function that groups by `keys` and sums all other columns."""
    return lambda rows: rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.drop(*keys).columns)
    )


def make_upsert_merge(*keys: str) -> MergeFunction:
    """Return a merge function that upserts on `keys`, keeping the row from the latest layer."""
    return lambda rows: rows.groupBy(*keys).agg(
        *(F.max_by(c, "layer").alias(c) for c in rows.drop(*keys).columns)
    )


def _parse_update_name(commit: str) -> str:
    return commit.partition("_")[2].removesuffix(".json")


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read Parquet table stored at `path`.

    `merge` combines the rows of consecutive layers into the rows of one equivalent layer. Its input has a
    `layer` column that numbers the layers from oldest to newest.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: MergeFunction

    def updates(self) -> list[str]:
        """Return the names of the committed updates, oldest first."""
        return [_parse_update_name(commit) for commit in self._commits()]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the latest committed snapshot. If `keys_df` is given, filter to its keys before merging."""
        return self._merged(self._layers(self._commits()), keys_df)

    def unmerged(self) -> DataFrame:
        """Read all current layers without merging them, for queries that only need a scan."""
        return self._scan(*self._layers(self._commits()))

    def update(self, changes_df: DataFrame, name: str | None = None) -> None:
        """Commit `changes_df` as a new layer. Its rows must not need merging with each other.

        A named update is skipped if one with the same `name` has already been committed, which makes
        additive updates idempotent.
        """
        commits = self._commits()
        if name in map(_parse_update_name, commits):
            log.info("Skipping %s, which %s already has", name, self.path)
            return
        layers = [*self._layers(commits), self._write(changes_df, generation=0)]
        while (
            len(
                tier := [
                    x for x in layers if x["generation"] == layers[-1]["generation"]
                ]
            )
            >= LAYERS_PER_GENERATION
        ):
            layers[-len(tier) :] = [
                self._write(self._merged(tier), tier[0]["generation"] + 1)
            ]
        commit = f"{len(commits):09d}_{name or 'update'}.json"
        files.create_text(
            self.spark,
            files.join(self.path, "commits"),
            commit,
            json.dumps(layers, indent=1),
        )
        log.info("Committed %s to %s", commit, self.path)

    def superseded_folders(self) -> list[str]:
        """Return the data directories the table no longer references. They can be deleted once no job is running."""
        active_folders = {layer["folder"] for layer in self._layers(self._commits())}
        all_folders = files.list_names(self.spark, files.join(self.path, "data"))
        return [
            files.join(self.path, "data", folder)
            for folder in all_folders
            if folder not in active_folders
        ]

    def _commits(self) -> list[str]:
        return files.list_names(self.spark, files.join(self.path, "commits"))

    def _layers(self, commits: list[str]) -> list[dict]:
        return (
            json.loads(
                files.read_text(
                    self.spark, files.join(self.path, "commits", commits[-1])
                )
            )
            if commits
            else []
        )

    def _scan(self, *layers: dict) -> DataFrame:
        paths = [
            files.escape_glob(files.join(self.path, "data", layer["folder"]))
            for layer in layers
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _merged(
        self, layers: list[dict], keys_df: DataFrame | None = None
    ) -> DataFrame:
        layer_dfs = [
            self._scan(layer).withColumn("layer", F.lit(index))
            for index, layer in enumerate(layers)
        ]
        rows = reduce(DataFrame.union, layer_dfs or [self._scan()])
        if keys_df is not None:
            rows = skew_join(rows, keys_df, keys_df.columns, "left_semi")
        return (self.merge(rows) if len(layers) > 1 else rows).select(
            *self.schema.names
        )

    def _write(self, rows: DataFrame, generation: int) -> dict:
        folder = uuid4().hex
        rows.select(*self.schema.names).write.parquet(
            files.join(self.path, "data", folder)
        )
        return {"folder": folder, "generation": generation}
