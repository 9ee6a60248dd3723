"""Batch and streaming readers for the Parquet input tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from restock.schemas import INPUT_TABLES
from restock.storage.files import Folder


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, data_dir).has(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory.

    Sales partitioned by ``posting_month=<first day>`` keep that column, so that reports can prune old
    months. Spark cannot skip them using Parquet statistics, which it ignores for TIMESTAMP_NTZ columns.
    """
    schema = INPUT_TABLES[name]
    df = spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
    partition_cols = ["posting_month"] if ("posting_month", "date") in df.dtypes else []
    return nan_to_null(df, [*schema.names, *partition_cols])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, processing each file once."""
    schema = INPUT_TABLES[name]
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return nan_to_null(reader.parquet(pattern, recursiveFileLookup=True))


def nan_to_null(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Select ``columns`` (all by default) and replace NaN with null, as the operators expect.

    A single NaN would propagate through a sum, and Spark's ``ceil`` silently converts it to 0.
    """
    dtypes = dict(df.dtypes)
    return df.selectExpr(
        *(
            (
                f"nanvl(`{name}`, NULL) AS `{name}`"
                if dtypes[name] == "double"
                else f"`{name}`"
            )
            for name in columns or dtypes
        )
    )
