"""CSV reports for buyers, stored at a fixed path or as daily snapshots."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from restock.session import checkpoint_dataframe

# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace in values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Cap the rows per file: multiline CSV is not splittable, and spreadsheets are limited to about this many rows.
_ROWS_PER_FILE = 1_000_000

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them when
# nullValue is set to something else, so use a random sentinel that will not appear in any report.
_NULL_SENTINEL = uuid.uuid4().hex


class CsvReports:
    """A directory of reports, each a subdirectory of CSV files with headers, ordered by file name."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def write(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[Column | str] = (),
        day: date | None = None,
    ) -> DataFrame:
        """Checkpoint and ``export`` a report, and return the checkpointed DataFrame to avoid recomputation."""
        df = checkpoint_dataframe(df)
        self.export(name, df, order_by, day)
        return df

    def export(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[Column | str] = (),
        day: date | None = None,
    ) -> None:
        """Overwrite a report, or only its snapshot for ``day``, with an already materialized DataFrame.

        A sort scans its input twice, and a recomputed floating-point sum could land in a different
        partition. Snapshots are written directly to their partition directory, because dynamic partition
        overwrite would keep the old rows when the new report is empty.
        """
        sorted_df = df.orderBy(*order_by) if order_by else df
        writer = sorted_df.write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
        )
        writer.csv(self._folder(name, day), mode="overwrite")

    def read(self, name: str, schema: StructType, day: date | None = None) -> DataFrame:
        """Read a report, or its snapshot for ``day``, preserving values exactly as written."""
        reader = self.spark.read.schema(schema).options(
            **_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL
        )
        return reader.csv(self._folder(name, day), mode="FAILFAST")

    def history(self, name: str, schema: StructType) -> DataFrame:
        """Read all snapshots of a report with a ``snapshot_date`` column, which supports partition pruning."""
        return self.read(
            name, StructType([*schema, StructField("snapshot_date", DateType())])
        )

    def _folder(self, name: str, day: date | None) -> str:
        return f"{self.path}/{name}" + (
            f"/snapshot_date={day.isoformat()}" if day else ""
        )
