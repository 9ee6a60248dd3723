"""Parallel JDBC reads and writes for relational databases."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod
from pyspark.sql.types import StructType

from restock.session import staged
from restock.sources.tables import nan_to_null
from restock.storage.tables import LOAD_MODES, LoadReport

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JdbcPartitionSpec:
    """A numeric, date or timestamp partition column and its approximate bounds for a parallel JDBC read.

    Rows outside the bounds are still read.
    """

    column: str
    lower: int | str
    upper: int | str


# Every load adds this column, a hash of the key, so that the table can be read in balanced partitions.
BUCKET_PARTITION_SPEC = JdbcPartitionSpec("key_bucket", 0, 4096)


@dataclass(frozen=True)
class Database:
    """A database defined by its JDBC URL, Spark JDBC options (user, password, ...) and connection limit.

    ``splits`` maps table names to partition specs for reading tables that were not written by ``load``.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    splits: Mapping[str, JdbcPartitionSpec] = field(default_factory=dict)

    def load(
        self,
        df: DataFrame,
        table: str,
        key: str,
        mode: str = "replace",
        refuse_empty: bool = False,
    ) -> LoadReport:
        """Replace or append to a table, and report the row counts. Mode ``fail`` only creates a missing table.

        ``key`` names a string column. It is created as VARCHAR so that the database can group and join by
        it, and rows with the same key share a bucket.

        Rows are written to a new staging table and then published in one transaction, so a failed load
        leaves the target unchanged. A task lost just after its commit is retried and inserts duplicates,
        which the row count check on the staging table detects.
        """
        if mode not in LOAD_MODES:
            raise ValueError(f"mode must be one of {LOAD_MODES}, not {mode!r}")
        spark, df = df.sparkSession, staged(df)
        exists = self.has_table(spark, table)
        count_before = self._count(spark, table) if exists else 0
        input_count = df.count()
        if (mode == "fail" and exists) or (refuse_empty and not input_count):
            log.warning(
                "database table %s, mode %s: refused %d rows, kept %d",
                table,
                mode,
                input_count,
                count_before,
            )
            return LoadReport(count_before, input_count, count_before, refused=True)

        with self._staging_table(df, table, key) as staging:
            if (staged_count := self._count(spark, staging)) != input_count:
                raise RuntimeError(
                    f"{staged_count} rows arrived for {table} instead of {input_count}: load it again"
                )
            if not exists:
                self._execute(spark, self._rename(staging, table))
            elif mode == "append":
                self._execute(spark, self._insert(spark, staging, table, df.columns))
            else:
                backup = f"{staging}_old"
                self._execute(
                    spark,
                    self._rename(table, backup),
                    self._rename(staging, table),
                    f"DROP TABLE {backup}",
                )
        report = LoadReport(
            count_before, input_count, self._count(spark, table), refused=False
        )
        log.info("database table %s, mode %s: %s", table, mode, report)
        return report

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Check whether the table exists in the connection's schema under its given, upper or lower case name."""
        with self._connection(spark) as connection:
            scope = (connection.getCatalog(), connection.getSchema())
            metadata = connection.getMetaData()
            return any(
                metadata.getTables(*scope, name, None).next()
                for name in (table, table.upper(), table.lower())
            )

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        split: JdbcPartitionSpec | None = BUCKET_PARTITION_SPEC,
    ) -> DataFrame:
        """Read a full table. If it was not written by ``load``, pass a custom ``split``, or None if it is small."""
        reader = spark.read.format("jdbc").options(**self._options(table))
        if split:
            reader = reader.options(
                partitionColumn=split.column,
                lowerBound=split.lower,
                upperBound=split.upper,
            )
        return reader.load().drop(BUCKET_PARTITION_SPEC.column)

    def read_query(
        self,
        spark: SparkSession,
        sql: str,
        split: JdbcPartitionSpec | None = BUCKET_PARTITION_SPEC,
    ) -> DataFrame:
        """Push a query down to the database. The query must select the partition column of ``split``."""
        return self.read_table(spark, f"({sql}) answer", split)

    def split_of(self, spark: SparkSession, table: str) -> JdbcPartitionSpec | None:
        """Return the table's configured partition spec, falling back to its bucket column if present."""
        return self.splits.get(
            table,
            (
                BUCKET_PARTITION_SPEC
                if BUCKET_PARTITION_SPEC.column in self._columns(spark, table)
                else None
            ),
        )

    def _columns(self, spark: SparkSession, table: str) -> list[str]:
        return spark.read.format("jdbc").options(**self._options(table)).load().columns

    @contextmanager
    def _staging_table(self, df: DataFrame, table: str, key: str) -> Iterator[str]:
        spark = df.sparkSession
        staging = f"{table}_{uuid.uuid4().hex[:12]}"
        bucketed = df.withColumn(
            BUCKET_PARTITION_SPEC.column,
            pmod(F.hash(key), lit(BUCKET_PARTITION_SPEC.upper)),
        )
        options = {
            **self._options(staging),
            "createTableColumnTypes": f"{key} VARCHAR(4000)",
        }
        try:
            # Omit the key column when null: Spark binds nulls as its default text type, which some databases reject for VARCHAR.
            bucketed.filter(col(key).isNotNull()).repartition(
                self.connections
            ).write.save(format="jdbc", **options)
            bucketed.filter(col(key).isNull()).drop(key).write.save(
                format="jdbc", mode="append", **options
            )
            yield staging
        finally:
            if self.has_table(spark, staging):
                self._execute(spark, f"DROP TABLE {staging}")

    def _insert(
        self, spark: SparkSession, staging: str, table: str, columns: list[str]
    ) -> str:
        """Build an INSERT for ``columns``, matched case-insensitively, plus the bucket column if the target has it."""
        quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier
        column_map = {name.lower(): name for name in self._columns(spark, table)}
        source_cols = (
            [*columns, BUCKET_PARTITION_SPEC.column]
            if BUCKET_PARTITION_SPEC.column in column_map
            else columns
        )
        target_cols = ", ".join(
            quote(column_map.get(name.lower(), name)) for name in source_cols
        )
        return f"INSERT INTO {table} ({target_cols}) SELECT {', '.join(map(quote, source_cols))} FROM {staging}"

    def _rename(self, table: str, new_name: str) -> str:
        if self.url.startswith(("jdbc:derby:", "jdbc:db2:")):
            return f"RENAME TABLE {table} TO {new_name}"
        return f"ALTER TABLE {table} RENAME TO {new_name}"

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _connection(self, spark: SparkSession) -> closing:
        """Open a connection with Spark's connection factory, so that the same JDBC classes and options apply."""
        jvm_sql = spark._jvm.org.apache.spark.sql
        options = spark._jvm.PythonUtils.toScalaMap(dict(self.options))
        jdbc_options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", options
        )
        return closing(
            jvm_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(jdbc_options)
            .apply(-1)
        )

    def _count(self, spark: SparkSession, table: str) -> int:
        return self.read_query(
            spark, f"SELECT COUNT(*) AS row_count FROM {table}", split=None
        ).first()[0]

    def _options(self, table: str) -> dict[str, str | int]:
        tuning = {
            "numPartitions": self.connections,
            "batchsize": 10_000,
            "fetchsize": 10_000,
        }
        return {
            **tuning,
            "preferTimestampNTZ": "true",
            **self.options,
            "url": self.url,
            "dbtable": table,
        }


@dataclass(frozen=True)
class DatabaseTable:
    """A database-backed substitute for a stored table that supports reads and full reloads."""

    spark: SparkSession
    database: Database
    name: str
    schema: StructType
    key: str

    def read(self) -> DataFrame:
        """Read the table lazily, as of the time an action runs. Only the ``entered_at`` column is optional."""
        df = self.database.read_table(
            self.spark, self.name, self.database.split_of(self.spark, self.name)
        )
        if "entered_at" not in map(str.lower, df.columns):
            df = df.withColumn("entered_at", lit(None))
        typed_df = df.select(
            *(col(column.name).cast(column.dataType) for column in self.schema)
        )
        # The no-op concat blocks predicate pushdown, so strings are never compared under the database's collation.
        string_exprs = {
            name: concat(name, lit(""))
            for name, dtype in typed_df.dtypes
            if dtype == "string"
        }
        return nan_to_null(typed_df.withColumns(string_exprs))

    def load(
        self,
        df: DataFrame,
        mode: str = "replace",
        refuse_empty: bool = False,
        **notes: Any,
    ) -> LoadReport:
        """Load ``df`` with the same interface as ``StoredTable.load``. ``notes`` are ignored."""
        return self.database.load(
            df.select(self.schema.names), self.name, self.key, mode, refuse_empty
        )


def create_embedded_database(spark: SparkSession, path: str) -> Database:
    """Set up Spark's bundled Derby database at ``path``, for trying out jobs without a server.

    It runs inside the driver JVM and is inaccessible to other processes, so it requires local mode.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "executors cannot reach an embedded database: set Settings.database"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(f"jdbc:derby:{urlparse(path).path};create=true", connections=4)
