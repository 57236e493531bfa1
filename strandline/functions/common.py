"""Shared helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    log,
    sort_array,
    struct,
    transform,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `body` uses it inside a loop over an array."""
    return transform(array(value), body)[0]


def round_score(value: Column) -> Column:
    """Round a score or mapping quality using floor(x + 0.499)."""
    return floor(value + 0.499).cast("int")


def clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def phred_of_count(count: Column) -> Column:
    """Return the Phred-scaled penalty for `count` equally likely candidates."""
    return round_score(log(count) * 4.343)


def concat_ordered(
    text: ColumnOrName, *order_by: ColumnOrName, separator: str = ""
) -> Column:
    """Concatenate a group's non-null strings, sorted by `order_by`. This aggregate is intended for small groups."""
    sorted_items = sort_array(
        collect_list(struct(*order_by, to_column(text).alias("_text")))
    )
    return array_join(sorted_items["_text"], separator)
