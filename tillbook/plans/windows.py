"""Window functions over groups that are too large for one task.

A standard window sends each group to a single task, and the largest company makes up a third of the network.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.plans.workspace import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindow:
    """An ordered window that processes range partitions (slices) of each group in parallel.

    Each calculation runs within the slices and is then adjusted using a summary of one row per slice.
    Group columns must not be null, and `order` must be unique within a group. Call `slice` on the input
    first; rows may be filtered and columns added between calculations.
    """

    group: Sequence[str]
    order: Sequence[Column | str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows into slices of roughly equal size.

        The range boundaries come from a random sample, so the result is checkpointed to keep them
        consistent across downstream reads and task retries.
        """
        partitioned = df.repartitionByRange(*self.group, *self.order)
        return materialize(
            partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )

    def running_sums(self, sliced: DataFrame, **values: Column) -> DataFrame:
        """Add each value's running sum through the current row as `<name>`, and its group total as `<name>_all`."""
        group_window = Window.partitionBy(*self.group)
        preceding_slices = self._across().rowsBetween(Window.unboundedPreceding, -1)
        running_window = self._within().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        offsets = (
            sliced.groupBy(*self._keys())
            .agg(*(F.sum(value).alias(name) for name, value in values.items()))
            .select(
                *self._keys(),
                F.struct(
                    *(F.sum(name).over(preceding_slices).alias(name) for name in values)
                ).alias("_before"),
                *(
                    F.sum(name).over(group_window).alias(f"{name}_all")
                    for name in values
                ),
            )
        )
        sums = {
            name: F.sum(value).over(running_window)
            + F.coalesce(F.col("_before")[name], F.lit(0))
            for name, value in values.items()
        }
        return sliced.join(offsets, self._keys()).withColumns(sums).drop("_before")

    def with_previous(
        self, sliced: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the lag of a non-null `value` as `output_col`, which is null on a group's first row."""
        return self._with_neighbour(sliced, output_col, value, step=-1)

    def with_next(self, sliced: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the lead of a non-null `value` as `output_col`, which is null on a group's last row."""
        return self._with_neighbour(sliced, output_col, value, step=1)

    def _with_neighbour(
        self, sliced: DataFrame, output_col: str, value: Column, step: int
    ) -> DataFrame:
        is_boundary = F.lead(value, -step).over(self._within()).isNull()
        boundary_values = (
            sliced.withColumn("_at_edge", is_boundary)
            .filter("_at_edge")
            .select(
                *self._keys(),
                F.lead(value, step).over(self._across()).alias("_handed_over"),
            )
        )
        return (
            sliced.withColumn(output_col, F.lead(value, step).over(self._within()))
            .join(boundary_values, self._keys())
            .withColumn(output_col, F.coalesce(output_col, "_handed_over"))
            .drop("_handed_over")
        )

    def _keys(self) -> list[str]:
        return [*self.group, _SLICE_COLUMN]

    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self._keys()).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(_SLICE_COLUMN)


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in a `rank` column.

    For small `k`, Spark limits each task to `k` rows per group before the shuffle. That optimization
    does not apply above the window group limit threshold, so a `SlicedWindow` is used instead.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
        )
    else:
        window = SlicedWindow(partition_by, order_by)
        ranked = window.running_sums(window.slice(df), rank=F.lit(1))
    return ranked.filter(F.col("rank") <= k).select(
        *df.columns, F.col("rank").cast("int")
    )
