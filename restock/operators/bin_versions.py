"""SCD Type 2 history of each bin, with one version for every change in its values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, max_by, row_number, struct

from restock.schemas import BIN

BIN_KEYS = ["item_code", "warehouse"]
_VALUE_COLUMNS = [name for name in BIN.names if name not in BIN_KEYS]


def get_bin_observations(records: DataFrame) -> DataFrame:
    """Deduplicate ``parse_pages`` records, keeping the last record for each bin in each response."""
    grouped = records.filter(col("item_code").isNotNull()).groupBy(
        *BIN_KEYS, "response_id", "fetched_at"
    )
    latest = grouped.agg(
        *(max_by(name, "record_no").alias(name) for name in _VALUE_COLUMNS)
    )
    return latest.select(*BIN.names, "response_id", "fetched_at")


def build_version_history(observations: DataFrame) -> DataFrame:
    """Build a numbered version for each change in ``get_bin_observations``, valid until the bin's next change.

    An observation with a null ``response_id`` sorts first. Expects at most one observation per bin and response.
    """
    bin_window = Window.partitionBy(*BIN_KEYS).orderBy("response_id")
    values = struct(*_VALUE_COLUMNS)
    changes = observations.withColumn(
        "changed", ~lag(values).over(bin_window).eqNullSafe(values)
    ).filter("changed")
    return changes.select(
        *BIN_KEYS,
        row_number().over(bin_window).cast("long").alias("version_no"),
        *_VALUE_COLUMNS,
        "response_id",
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(bin_window).alias("valid_to"),
    )
