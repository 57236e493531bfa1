"""Query lookup by name, and the equivalent SQL for queries that have it."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from strandline.queries import (
    alignments,
    genes,
    hits,
    mapping,
    reads,
    reference,
    seeding,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            mapping,
            streams,
            seeding,
            reference,
            genes,
            hits,
            alignments,
            reads,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def writes_files(query: Callable[..., DataFrame]) -> bool:
    return "output" in inspect.signature(query).parameters


def queries_with_sql() -> list[str]:
    file_names = (file.name for file in resources.files(__package__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def sql_statement(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for a query. It expects views named after the input tables."""
    return resources.files(__package__).joinpath(f"{query_name}.sql").read_text()
