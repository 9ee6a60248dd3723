"""End-to-end pipelines from raw input to final outputs."""

import logging
import threading
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from restock.functions.numbers import total
from restock.operators import orders
from restock.plans import publishing
from restock.plans.erp import reload_items, reload_stock
from restock.plans.publishing import BRANDS, COLLECTIONS, LINES, META
from restock.plans.reports import ReportSet
from restock.plans.sales_import import reload_sales
from restock.session import checkpoint_dataframe, run_concurrently
from restock.settings import DEFAULTS, Settings
from restock.storage.journal import Journal
from restock.workspace import Workspace

log = logging.getLogger(__name__)

PHASES = ("reload", "reports", LINES, BRANDS, META)


class PurchasingCycle:
    """A resumable pipeline that reloads items and stock, writes all reports, and publishes orders.

    Each stage is recorded in the journal on completion, and interrupted stages are safe to retry.
    If the workspace has an incomplete cycle, it is resumed with its original planning time unless
    ``resume`` is false.
    """

    def __init__(
        self,
        workspace: Workspace,
        collections: Sequence[str] = COLLECTIONS,
        resume: bool = True,
    ) -> None:
        publishing.validate_collections(collections)
        self._collections = [*collections, META] if collections else []
        self._journal = Journal(workspace.spark, f"{workspace.root}/progress/cycle")
        self._journal_lock = threading.Lock()
        if not resume or self._journal.latest().get("complete", True):
            self._journal.commit(
                as_of=workspace.settings.as_of.isoformat(), finished=[], complete=False
            )
        self.workspace = workspace.at(
            datetime.fromisoformat(self._journal.latest()["as_of"])
        )
        self._reports = ReportSet(self.workspace)

    @property
    def finished_stages(self) -> list[str]:
        with self._journal_lock:
            return self._journal.latest()["finished"]

    def run(self, until: str = PHASES[-1]) -> None:
        """Run the remaining stages, up to and including the phase ``until``."""
        workspace, reports = self.workspace, self._reports
        phases = {
            "reload": self._reload,
            "reports": self._write_reports,
            LINES: partial(
                self._publish,
                LINES,
                lambda: publishing.publish_lines(workspace, reports.lines),
            ),
            BRANDS: partial(
                self._publish,
                BRANDS,
                lambda: publishing.publish_brands(workspace, reports.lines),
            ),
            META: partial(
                self._publish, META, lambda: publishing.write_refresh_marker(workspace)
            ),
        }
        for phase in PHASES[: PHASES.index(until) + 1]:
            phases[phase]()
        if until == PHASES[-1]:
            self._journal.commit(complete=True)

    def manifest(self) -> DataFrame:
        """Read each output back from storage and return its row count and control total."""
        workspace, reports = self.workspace, self._reports
        outputs = [
            ("item_table", workspace.items.read(), None),
            ("stock_table", workspace.stock.read(), "actual_qty"),
            *(
                (name, reports.read(name), report.control)
                for name, report in reports.reports.items()
            ),
            *(
                (name, publishing.published(workspace, name), "total_value")
                for name in COLLECTIONS
            ),
            (META, publishing.published(workspace, META), None),
        ]
        return reduce(
            DataFrame.unionByName, (_summarize_output(*output) for output in outputs)
        )

    def _reload(self) -> None:
        loaders = {"item_table": reload_items, "stock_table": reload_stock}
        self._together(
            {
                stage: partial(loader, self.workspace)
                for stage, loader in loaders.items()
            }
        )

    def _write_reports(self) -> None:
        reports = self._reports
        reports.positions = self._stored("stock_positions", reports.positions)
        reports.base = self._stored("planning_base", reports.base)
        self._together(
            {name: partial(reports.export, name) for name in reports.reports}
        )

    def _publish(self, collection: str, action: Callable[[], object]) -> None:
        if collection in self._collections:
            self._once(collection, action)

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` once per cycle so outputs stay consistent even if sales arrive between restarts."""
        table = self.workspace.table(name, df.schema)
        self._once(name, partial(table.replace, df))
        return table.read()

    def _together(self, stages: dict[str, Callable[[], object]]) -> None:
        run_concurrently(
            self.workspace.spark,
            [partial(self._once, stage, action) for stage, action in stages.items()],
        )

    def _once(self, stage: str, action: Callable[[], object]) -> None:
        if stage in self.finished_stages:
            log.info("stage %s was finished earlier", stage)
            return
        action()
        with self._journal_lock:
            self._journal.commit(finished=[*self._journal.latest()["finished"], stage])


def run_full_cycle(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    collections: Sequence[str] = COLLECTIONS,
    resume: bool = True,
) -> DataFrame:
    """Run or resume the purchasing cycle and return a manifest of its outputs."""
    cycle = PurchasingCycle(Workspace(spark, data_dir, settings), collections, resume)
    cycle.run()
    return cycle.manifest()


def run_full_cycle_with_restarts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    stops: Sequence[str] = ("reload", LINES),
) -> DataFrame:
    """Run the cycle, restarting after each phase in ``stops``, and return the published order lines.

    The runs share only persisted state, which tests recovery against a deployment's own storage.
    """
    workspace = Workspace(spark, data_dir, settings)
    for until in (*stops, PHASES[-1]):
        PurchasingCycle(workspace).run(until)
    marker = (
        publishing.published(workspace, META)
        .filter(col("doc_id") == publishing.REFRESH_MARKER)
        .first()
    )
    return publishing.published(workspace, LINES).select(
        "doc_id",
        "brand_code",
        *orders.demand_columns(settings),
        "total_value",
        lit(marker.refreshed_at).alias("refreshed_at"),
    )


def build_orders_from_raw(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reload items, stock and sales from raw input, export the order CSVs, and return a summary per brand."""
    workspace = Workspace(spark, data_dir, settings)
    run_concurrently(
        spark,
        [
            partial(loader, workspace)
            for loader in (reload_items, reload_stock, reload_sales)
        ],
    )
    reports = ReportSet(workspace)
    reports.lines = checkpoint_dataframe(reports.lines)
    run_concurrently(
        spark,
        [partial(reports.export, name) for name in ("sku_orders", "brand_orders")],
    )
    return orders.summarise_brands(reports.lines, settings)


def _summarize_output(
    name: str, df: DataFrame, control_column: str | None
) -> DataFrame:
    control_total = total(control_column) if control_column else lit(None)
    return df.agg(
        lit(name).alias("output_name"),
        count("*").alias("row_count"),
        control_total.cast("double").alias("control_total"),
    )
