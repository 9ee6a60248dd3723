"""Settings from a TOML file. ``examples/planning.toml`` shows every section."""

import os
import tomllib
from collections.abc import Mapping
from string import Template
from typing import Any

from restock.settings import Market, Settings
from restock.sources.database import Database, JdbcPartitionSpec
from restock.sources.paged_api import HttpTransport
from restock.storage.firestore import FirestoreStore


def read_config(path: str) -> dict[str, Any]:
    """Parse a TOML config file into keyword arguments for ``Settings``.

    In sections that hold credentials, ``${NAME}`` expands to the value of that environment variable.
    """
    with open(path, "rb") as file:
        config = _list_to_tuple(tomllib.load(file))
    if "markets" in config:
        config["markets"] = tuple(
            Market(code, **rules) for code, rules in config["markets"].items()
        )
    if "erp" in config:
        config["erp"] = HttpTransport(**_expand_env_vars(config["erp"]))
    if "database" in config:
        partition_specs = {
            table: JdbcPartitionSpec(**spec)
            for table, spec in config["database"].pop("splits", {}).items()
        }
        config["database"] = Database(
            **_expand_env_vars(config["database"]), splits=partition_specs
        )
    if "firestore" in config:
        config["document_store"] = FirestoreStore(**config.pop("firestore"))
    unknown_keys = sorted(config.keys() - Settings.__dataclass_fields__.keys())
    if unknown_keys:
        raise ValueError(f"{path} has unknown settings: {', '.join(unknown_keys)}")
    return config


def _list_to_tuple(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _list_to_tuple(item) for key, item in value.items()}
    return tuple(value) if isinstance(value, list) else value


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return Template(value).substitute(os.environ) if isinstance(value, str) else value
