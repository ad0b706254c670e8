"""Registry of all plans by name, used by the CLI and the tests."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from plaudit.plans import (
    collection,
    enrichment,
    features,
    ingest,
    scoring,
    search,
    shares,
    stages,
    topics,
    training,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: plan
    for module in (
        collection,
        ingest,
        topics,
        features,
        training,
        scoring,
        shares,
        search,
        enrichment,
        stages,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def describe_plans() -> str:
    """Return a listing of every plan's name and docstring, grouped by module."""
    lines = []
    for module, plans in groupby(PLANS.values(), key=inspect.getmodule):
        lines += [
            "",
            module.__doc__,
            *(f"  {plan.__name__:<34}{plan.__doc__}" for plan in plans),
        ]
    return "\n".join(lines)


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB query that produces a plan's exact result, or ``None`` if it has no SQL equivalent."""
    return getattr(
        importlib.import_module(f"{PLANS[name].__module__}_sql"), name.upper(), None
    )
