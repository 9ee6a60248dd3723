"""Add group-level aggregates to each row, using salting to handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64


def salt(df: DataFrame, salt_by: Column | str) -> Column:
    """Return a deterministic salt that spreads a key's rows over as many buckets as there are shuffle partitions."""
    return pmod(
        xxhash64(salt_by),
        lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    **aggs: tuple[Callable[..., Column], Column | str]
) -> DataFrame:
    """For each ``name=(agg_fn, column)``, add the aggregate over the rows with the same non-null ``keys``.

    A plain window function would send each group to a single task. Instead, groups are salted by ``salt_by``
    and only their partial aggregates are combined, so ``agg_fn`` must also be able to merge its own partial
    results: sum, min or max. ``df`` is read twice.
    """
    salted_df = df.withColumn("_salt", salt(df, salt_by))
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items())
    )
    group_window = Window.partitionBy(*keys)
    merged_df = partial_df.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted_df.join(merged_df, [*keys, "_salt"]).drop("_salt")
