"""The named functions that the command line offers, by kind."""

import importlib
import inspect
import pkgutil
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

_PACKAGES = (
    "clickflow.plans",
    "clickflow.streaming",
    "clickflow.serving",
    "clickflow.models",
)
_registry: dict[str, dict[str, Callable]] = defaultdict(dict)


def _make_register_decorator(kind: str) -> Callable[[Callable], Callable]:
    def list_function(function: Callable) -> Callable:
        _registry[kind][function.__name__] = function
        return function

    return list_function


# Takes (spark, data_dir), runs over the whole tables in that folder and returns its result.
query = _make_register_decorator("query")

# Takes a StreamRun and starts streaming queries through it.
stream_job = _make_register_decorator("stream")

# Takes the session and locations, and changes stored tables.
batch_job = _make_register_decorator("batch")

# Takes the session and a job's target, and answers a question from what the job has stored.
lookup = _make_register_decorator("lookup")


def listed(kind: str) -> dict[str, Callable]:
    """All functions of one kind, by name."""
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
    return dict(sorted(_registry[kind].items()))


def load_expected_sql(function: Callable, name: str | None = None) -> str | None:
    """DuckDB SQL over the input tables that states what a query returns, where SQL can state it.

    ``name`` picks another statement beside the query, for one that covers only some of its columns.
    """
    statement = (
        Path(inspect.getfile(function)).parent
        / "sql"
        / f"{name or function.__name__}.sql"
    )
    return statement.read_text(encoding="utf-8") if statement.is_file() else None
