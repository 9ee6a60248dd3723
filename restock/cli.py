"""Command-line interface for running the full purchasing cycle or a single job."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from restock.config import read_config
from restock.plans import (
    audits,
    cycle,
    database,
    erp,
    forecasting,
    history,
    maintenance,
    publishing,
    purchasing,
    reports,
    sales_analysis,
    sales_import,
)
from restock.session import build_session
from restock.settings import Settings
from restock.streaming import ingest, live_orders, live_reports, moving_forecast

_JOB_MODULES = [
    *(
        cycle,
        erp,
        sales_import,
        database,
        reports,
        publishing,
        purchasing,
        history,
        maintenance,
    ),
    *(
        forecasting,
        sales_analysis,
        audits,
        ingest,
        live_reports,
        live_orders,
        moving_forecast,
    ),
]


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a function whose parameters start with ``spark, data_dir, settings``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:3]
        == ["spark", "data_dir", "settings"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, and show or save its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("restock").setLevel(logging.INFO)
    config = {"as_of": datetime.now().replace(microsecond=0)}
    config |= read_config(args.config) if args.config else {}
    config |= {
        name: vars(args)[name] for name in ("as_of", "output_dir") if vars(args)[name]
    }
    job, options = jobs()[args.job], dict(args.option)
    result_df = job(build_session(), args.data_dir, Settings(**config), **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    summaries = [
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs().items()
    ]
    parser = argparse.ArgumentParser(
        prog="restock",
        description="Purchase planning on Spark.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs(), metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--output-dir", help="the shared folder for stored tables, reports and progress"
    )
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the planning time (default: now)"
    )
    parser.add_argument(
        "--config", help="a TOML file of markets, channels, horizons and connections"
    )
    parser.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        help="NAME=VALUE for the job itself",
    )
    parser.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing its top",
    )
    return parser


def _parse_option(text: str) -> tuple[str, Any]:
    """Parse a ``NAME=VALUE`` job option. The value is read as TOML (numbers, times, lists) or else as a string."""
    name, _, value = text.partition("=")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value
