"""Tests for settings, the config file, the shared checkpoint directory and the CLI."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from restock import DEFAULTS, Market, Settings, cli
from restock.config import read_config
from restock.plans import reports_sql
from restock.session import get_checkpoint_dir
from restock.workspace import Workspace
from tests.helpers import assert_matches_sql

EXAMPLE_CONFIG_PATH = str(
    Path(__file__).resolve().parents[1] / "examples" / "planning.toml"
)


@pytest.mark.parametrize(
    "values",
    [
        {"as_of": datetime(2026, 5, 31, tzinfo=UTC)},
        {"markets": ()},
        {"markets": (Market("Gulf States", ("A",)),)},
        {"markets": (Market("a", ("Same Co",)), Market("b", ("Same Co",)))},
        {"channels": {"shop": ("VIP",), "web": ("VIP",)}},
        {"recent_months": 7},
        {"review_horizon": 7},
        {"erp_connections": 0},
        {"tables_in_database": True},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        Settings(**values)


def test_example_config_loads():
    settings = Settings(**read_config(EXAMPLE_CONFIG_PATH))
    assert settings.market_codes == ["uae", "qat", "ksa"]
    assert (settings.markets[1], settings.channels) == (
        DEFAULTS.markets[1],
        DEFAULTS.channels,
    )


def test_credentials_are_read_from_environment_and_hidden_from_repr(
    tmp_path, monkeypatch
):
    # Dummy password used only for testing.
    monkeypatch.setenv("TEST_PASSWORD", "not-a-real-password")
    config_path = tmp_path / "planning.toml"
    config_path.write_text("""
        erp = { base_url = "https://erp.example.com", user = "planner", password = "${TEST_PASSWORD}" }
        database = { url = "jdbc:example", options = { password = "${TEST_PASSWORD}" } }
        firestore = { project = "example" }
    """)
    settings = Settings(**read_config(str(config_path)))
    assert (
        settings.erp.password
        == settings.database.options["password"]
        == "not-a-real-password"
    )
    assert settings.document_store.project == "example"
    assert "not-a-real-password" not in repr(settings)


def test_rejects_unknown_config_key(tmp_path):
    (tmp_path / "planning.toml").write_text("order_horizont = 3")
    with pytest.raises(ValueError, match="order_horizont"):
        read_config(str(tmp_path / "planning.toml"))


def test_outputs_default_to_checkpoint_dir(spark, odd_dir):
    assert Workspace(spark, odd_dir).root.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_rejects_data_dir_without_input_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no input table"):
        Workspace(spark, str(tmp_path)).order_lines()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_cli_runs_single_job_with_options(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        "--as-of",
        "2026-05-31T08:30",
        "--option",
        'markets=["qat"]',
        "--output-dir",
        str(tmp_path),
    ]
    cli.main(["market_demand", odd_dir, *options, "--save", f"{tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), odd_dir, reports_sql.DEMAND_QAT
    )
    assert [path.name for path in (tmp_path / "reports").iterdir()] == ["demand_qat"]
