"""Jobs that compact and partition stored tables for faster reads without changing their data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from restock.functions.numbers import total
from restock.session import run_concurrently
from restock.settings import DEFAULTS, Settings
from restock.workspace import Workspace


def partition_sales_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Partition the sales table by posting month to enable partition pruning, and return monthly totals.

    Lines with a null date share one partition. Readers use the old table until the rewrite is complete.
    """
    sales = Workspace(spark, data_dir, settings).sales
    sales.compact()
    sales_by_month = sales.read().groupBy("posting_month")
    return sales_by_month.agg(
        count("*").alias("line_count"),
        count_distinct("invoice").alias("invoice_count"),
        count_distinct("item_code").alias("item_count"),
        total("stock_qty").alias("units"),
        total("amount").alias("amount"),
        F.max("entered_at").alias("last_entered_at"),
    )


def compact_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compact merge and streaming deltas into the item and stock tables and return their row counts."""
    workspace = Workspace(spark, data_dir, settings)
    tables = {"items": workspace.items, "stock": workspace.stock}
    run_concurrently(spark, [table.compact for table in tables.values()])
    items, stock = (
        table.read().select(lit(name).alias("table")) for name, table in tables.items()
    )
    return items.union(stock).groupBy("table").agg(count("*").alias("row_count"))
