"""Discovery of the built-in queries and their reference SQL by name."""

import importlib
import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

PLAN_MODULES = (
    "feeds",
    "bars",
    "trades",
    "book",
    "history",
    "signals",
    "live",
    "models",
)


class Plan(NamedTuple):
    """A built-in query's module name, function and optional reference SQL."""

    area: str
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def discover_plans() -> dict[str, Plan]:
    """Return a plan for each public function in `PLAN_MODULES`, with its matching SQL if any."""
    plans = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"{__package__}.{module_name}")
        sql_module = importlib.import_module(f"{__package__}.{module_name}_sql")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and name[0] != "_"
            ):
                plans[name] = Plan(
                    module_name, member, getattr(sql_module, name.upper(), None)
                )
    return plans
