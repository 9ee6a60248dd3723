"""Order lines and brand totals keyed for publishing.

Document ids cannot contain ``/``, so two codes can collide on the same id. The code that sorts last is kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from restock.functions.numbers import sum_columns
from restock.functions.text import sanitize_document_id
from restock.operators.changes import any_field_differs, diff_by_key
from restock.operators.orders import demand_columns
from restock.operators.sales import filter_item_lines
from restock.settings import Settings


def deduplicate_by_doc_id(df: DataFrame, code_column: str) -> DataFrame:
    """Derive ``doc_id`` from ``code_column`` and keep the row with the greatest code for each id."""
    retained_row = max_by(struct(*df.columns), code_column).alias("winner")
    return (
        df.groupBy(sanitize_document_id(code_column).alias("doc_id"))
        .agg(retained_row)
        .select("doc_id", "winner.*")
    )


def diff_order_lines(
    old_lines: DataFrame, new_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Compare the order lines of two runs by ``doc_id`` using ``diff_by_key``."""
    old_rate = col("old.valuation_rate")
    new_rate = col("new.valuation_rate")
    # Use a relative tolerance: floating-point error can shift an average cost between runs even if no bin changed.
    rate_changed = (F.abs(new_rate - old_rate) > 1e-9 * F.abs(old_rate)) | (
        old_rate.isNull() != new_rate.isNull()
    )
    has_changed = (
        any_field_differs(
            ["item_code", "item_name", "brand", *demand_columns(settings)]
        )
        | rate_changed
    )
    return diff_by_key(
        deduplicate_by_doc_id(old_lines, "item_code"),
        deduplicate_by_doc_id(new_lines, "item_code"),
        ["doc_id"],
        has_changed,
    )


def get_line_change_details(line_changes: DataFrame, settings: Settings) -> DataFrame:
    """Flatten the output of ``diff_order_lines`` into old and new quantities and values."""
    sides = ("old", "new")
    return line_changes.select(
        "doc_id",
        "change_kind",
        *(
            sum_columns(col(side)[name] for name in demand_columns(settings)).alias(
                f"{side}_demand"
            )
            for side in sides
        ),
        *(col(side)["total_value"].alias(f"{side}_value") for side in sides),
    )


def find_key_collisions(items: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the item codes in ``items`` or ``sales`` whose document ids collide, flagging the one that is kept."""
    codes = (
        items.select("item_code")
        .union(filter_item_lines(sales).select("item_code"))
        .distinct()
    )
    codes = codes.withColumn("doc_id", sanitize_document_id("item_code"))
    collisions = (
        codes.groupBy("doc_id")
        .agg(count("*").alias("code_count"), F.max("item_code").alias("winner"))
        .filter(col("code_count") > 1)
    )
    is_retained = (col("item_code") == col("winner")).alias("wins")
    return codes.join(collisions, "doc_id").select(
        "item_code", "doc_id", "code_count", is_retained
    )
