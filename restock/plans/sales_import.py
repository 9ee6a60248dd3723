"""Jobs that parse, validate and import raw sales register exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from restock.functions.dates import posting_month
from restock.functions.numbers import total
from restock.session import checkpoint_dataframe, run_concurrently, staged
from restock.settings import DEFAULTS, Settings
from restock.sources import sales_exports
from restock.storage.tables import LoadReport
from restock.workspace import Workspace


def reload_sales(workspace: Workspace) -> LoadReport:
    """Overwrite the sales table with valid records from the deduplicated exports, unless there are none."""
    exports = workspace.exports()
    distinct_files = checkpoint_dataframe(sales_exports.deduplicate_exports(exports))
    validated_records = staged(
        sales_exports.validate_records(
            exports.join(distinct_files, "export_id", "left_semi")
        )
    )
    load_report, _ = run_concurrently(
        workspace.spark,
        [
            lambda: workspace.sales.load(
                sales_exports.get_valid_records(validated_records), refuse_empty=True
            ),
            lambda: _quarantine_rejects(workspace, validated_records),
        ],
    )
    if not load_report.refused:
        workspace.imported_files.replace(distinct_files)
    return load_report


def sales_export_headers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize the column names of every export, and flag name collisions."""
    return sales_exports.parse_export_headers(
        Workspace(spark, data_dir, settings).exports()
    )


def sales_export_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the exports into one DataFrame of string fields, regardless of their column order."""
    return sales_exports.parse_export_records(
        Workspace(spark, data_dir, settings).exports()
    )


def sales_export_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine and return the files and records that fail validation, with their rejection reasons."""
    workspace = Workspace(spark, data_dir, settings)
    return _quarantine_rejects(
        workspace, sales_exports.validate_records(workspace.exports())
    )


def clean_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the exports into typed sales records, overwrite the CSV, and quarantine invalid records."""
    workspace = Workspace(spark, data_dir, settings)
    validated_records = staged(sales_exports.validate_records(workspace.exports()))
    valid_sales = sales_exports.get_valid_records(validated_records).drop("entered_at")
    write_tasks = [
        lambda: workspace.reports.export("clean_sales", valid_sales),
        lambda: _quarantine_rejects(workspace, validated_records),
    ]
    run_concurrently(spark, write_tasks)
    return valid_sales


def import_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the sales table from the exports, and return its control totals per month and company."""
    workspace = Workspace(spark, data_dir, settings)
    reload_sales(workspace)
    return _compute_control_totals(workspace.sales.read())


def import_sales_register(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    file_name: str = "sales_register.csv",
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Overwrite the sales table from one CSV dump of any size in ``data_dir``, and return its control totals."""
    workspace = Workspace(spark, data_dir, settings)
    register = sales_exports.read_register(
        spark, f"{data_dir}/{file_name}", quoted_line_breaks
    )
    if not workspace.sales.load(register, refuse_empty=True).refused:
        workspace.imported_files.replace(
            workspace.imported_files.read().filter("false")
        )
    return _compute_control_totals(workspace.sales.read())


def _compute_control_totals(sales: DataFrame) -> DataFrame:
    grouped_sales = sales.groupBy(posting_month().alias("posting_month"), "company")
    return grouped_sales.agg(
        count("*").alias("line_count"),
        total("stock_qty").alias("units"),
        total("amount").alias("amount"),
        total("total").alias("total"),
    )


def _quarantine_rejects(
    workspace: Workspace, validated_records: DataFrame
) -> DataFrame:
    rejects = sales_exports.get_rejected_records(validated_records)
    table = workspace.quarantine("sales_rejects", rejects.schema)
    table.replace(rejects)
    return table.read()
