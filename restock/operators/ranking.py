"""Skew-resistant row numbers and running sums.

A window function sorts each group in one task, which fails when one brand or market holds a third
of the rows. These operators range-partition the rows evenly instead. Each partition is processed
independently, then adjusted by an offset from a small table of per-partition totals.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from restock.session import checkpoint_dataframe, staged

_SLICE = "_slice"
_PLACE = "_place"
_START = "_start"


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number as the bigint column ``name``, either globally or within each group.

    The columns in ``within`` must not be null.
    """
    partitioned = _range_partition(df, [*within, *order_by])
    partition_stats = partitioned.groupBy(_SLICE, *within).agg(
        count("*").alias("size"), F.min(_PLACE).alias("first")
    )
    if within:
        preceding_count = F.sum("size").over(
            Window.partitionBy(*within).orderBy(_SLICE)
        ) - col("size")
        offsets = partition_stats.select(
            _SLICE, *within, (preceding_count - col("first")).alias(_START)
        )
        # Materialize the offsets so Spark knows their size and can broadcast them if small, avoiding a second shuffle.
        with_offsets = partitioned.join(staged(offsets), [_SLICE, *within])
    else:
        with_offsets = partitioned.withColumn(
            _START, _global_partition_offset(partition_stats)
        )
    return with_offsets.select(*df.columns, (col(_START) + col(_PLACE) + 1).alias(name))


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str],
    **amounts: Column,
) -> DataFrame:
    """For each ``name=amount``, add the inclusive running sum ``name`` and the group total ``<name>_total``.

    Neither the amounts nor the columns in ``within`` may be null.
    """
    partitioned = _range_partition(df, [*within, *order_by]).withColumns(amounts)
    partition_totals = partitioned.groupBy(_SLICE, *within).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    group_window = Window.partitionBy(*within)
    offsets = partition_totals.select(
        _SLICE,
        *within,
        *(
            (F.sum(name).over(group_window.orderBy(_SLICE)) - col(name)).alias(
                name + _START
            )
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
    )
    running_window = (
        Window.partitionBy(_SLICE, *within)
        .orderBy(_PLACE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(name).over(running_window) for name in amounts}
    )
    return local_sums.join(offsets, [_SLICE, *within]).select(
        *df.columns,
        *((col(name + _START) + col(name)).alias(name) for name in amounts),
        *(f"{name}_total" for name in amounts),
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``, adding a partition ID and a row ID that is consecutive within each partition.

    Partition boundaries are sampled. Checkpointing fixes them, so all downstream consumers and
    retried tasks see the same boundaries.
    """
    id_columns = {_SLICE: spark_partition_id(), _PLACE: monotonically_increasing_id()}
    return checkpoint_dataframe(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(id_columns)
    )


def _global_partition_offset(partition_stats: DataFrame) -> Column:
    """Return each partition's row number offset as a lookup into an array literal.

    Without groups there is only one row per shuffle partition, so the stats are safe to collect.
    """
    rows = sorted(partition_stats.collect())
    offsets = [0] * (rows[-1][_SLICE] + 1 if rows else 1)
    for row, preceding_count in zip(
        rows, accumulate((row["size"] for row in rows), initial=0)
    ):
        offsets[row[_SLICE]] = preceding_count - row["first"]
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[{_SLICE}]")
