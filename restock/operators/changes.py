"""Change detection between two versions of a keyed table. Comparisons are null-safe unless stated otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from restock.functions.numbers import coalesce_zero
from restock.functions.rules import any_of

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"

NULL_WAREHOUSE_FLAG = "no_warehouse"


def diff_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    change_condition: Column | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Return one row per added, removed or changed key, with its ``old`` and ``new`` values as structs.

    ``change_condition`` is a predicate on the two structs; by default, it is true if any value differs.

    A null-safe join shuffles ``new_df`` even if it is already partitioned by the keys. Disable
    ``null_safe`` if ``new_df`` has no null keys to get the same result without that shuffle.
    """
    if change_condition is None:
        change_condition = any_field_differs(
            [name for name in new_df.columns if name not in keys]
        )
    change_kind = (
        when(col("old").isNull(), ADDED)
        .when(col("new").isNull(), REMOVED)
        .when(change_condition, CHANGED)
    )
    joined = _join_old_and_new(old_df, new_df, keys, "full", null_safe)
    return joined.select(*keys, change_kind.alias("change_kind"), "old", "new").filter(
        col("change_kind").isNotNull()
    )


def any_field_differs(field_names: Sequence[str]) -> Column:
    """Return whether the ``old`` and ``new`` structs differ in any of the given fields."""
    return any_of(
        ~col("old")[name].eqNullSafe(col("new")[name]) for name in field_names
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``."""
    return left.join(
        right.select(*_alias_join_keys(keys)),
        _null_safe_join_conditions(keys),
        "left_anti",
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``."""
    return left.join(
        right.select(*_alias_join_keys(keys)),
        _null_safe_join_conditions(keys),
        "left_semi",
    )


def filter_newer_rows(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Drop incoming rows whose key is already stored with an equal or higher value in ``version_column``."""
    stored_versions = stored.select(
        *_alias_join_keys(keys), col(version_column).alias("stored_version")
    )
    return incoming.join(
        stored_versions,
        [
            *_null_safe_join_conditions(keys),
            col("stored_version") >= col(version_column),
        ],
        "left_anti",
    )


def classify_upserts(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each incoming row with its ``merge_action``: inserted, updated or unchanged."""
    value_columns = [name for name in stored.columns if name not in keys]
    action = (
        when(col("old").isNull(), "inserted")
        .when(any_field_differs(value_columns), "updated")
        .otherwise("unchanged")
    )
    joined = _join_old_and_new(stored, incoming.select(*stored.columns), keys, "left")
    return joined.select(*keys, "new.*", action.alias("merge_action"))


def encode_null_warehouse(bins: DataFrame) -> DataFrame:
    """Encode null warehouses as empty strings, adding ``NULL_WAREHOUSE_FLAG`` to distinguish them from empty names."""
    return bins.withColumn(NULL_WAREHOUSE_FLAG, isnull("warehouse")).fillna(
        {"warehouse": ""}
    )


def decode_null_warehouse(bins: DataFrame) -> DataFrame:
    """Restore null warehouses and drop the flag, reversing ``encode_null_warehouse``."""
    return bins.withColumn(
        "warehouse", when(~col(NULL_WAREHOUSE_FLAG), col("warehouse"))
    ).drop(NULL_WAREHOUSE_FLAG)


def build_stock_movements(bin_diff: DataFrame) -> DataFrame:
    """Flatten the ``diff_by_key`` result for two stock tables into old and new quantities and valuation rates."""
    return bin_diff.select(
        "item_code",
        "warehouse",
        "change_kind",
        col("old.actual_qty").alias("old_qty"),
        col("new.actual_qty").alias("new_qty"),
        (coalesce_zero("new.actual_qty") - coalesce_zero("old.actual_qty")).alias(
            "qty_change"
        ),
        col("old.valuation_rate").alias("old_rate"),
        col("new.valuation_rate").alias("new_rate"),
    )


def _join_old_and_new(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = True,
) -> DataFrame:
    def build_value_struct(df: DataFrame) -> Column:
        return struct(*(name for name in df.columns if name not in keys))

    join_conditions = (
        _null_safe_join_conditions(keys)
        if null_safe
        else [col(key) == col(f"other_{key}") for key in keys]
    )
    # Flat columns are cheaper to shuffle and sort, so pack the old values into a struct only after the join.
    old_flat = old_df.select(
        *_alias_join_keys(keys), lit(True).alias("has_old"), *old_df.drop(*keys).columns
    )
    joined = new_df.select(*keys, build_value_struct(new_df).alias("new")).join(
        old_flat, join_conditions, how
    )
    joined = joined.withColumn("old", when(col("has_old"), build_value_struct(old_df)))
    return joined.select(
        *(coalesce(key, f"other_{key}").alias(key) for key in keys), "old", "new"
    )


def _alias_join_keys(keys: Sequence[str]) -> list[Column]:
    return [col(key).alias(f"other_{key}") for key in keys]


def _null_safe_join_conditions(keys: Sequence[str]) -> list[Column]:
    return [col(key).eqNullSafe(col(f"other_{key}")) for key in keys]
