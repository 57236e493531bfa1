"""Skew-resistant joins that distribute a hot key over many tasks.

Adaptive execution splits a skewed join only if both sides come directly from a shuffle, which excludes the
common case of joining rows with their own aggregate. These joins do not depend on it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from strandline.plans.workspace import (
    BROADCAST_ROWS,
    broadcast_if_small,
    materialize,
    prevent_broadcast,
)

ROWS_PER_SALT = 1 << 16
PROBED_ONE_IN = 256


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join that limits each task to about `ROWS_PER_SALT` rows of `left` per key.

    The rows of a hot key are salted with a hash of `spread_by`, and the key's rows in `right` are replicated
    for each salt. Hot keys are estimated in a pass over `left`; the estimate does not affect the result.
    """
    sample = left.where(xxhash64(lit("probe"), *spread_by) % PROBED_ONE_IN == 0)
    estimates = sample.groupBy(*keys).agg(
        ceil(count("*") * PROBED_ONE_IN / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = materialize(estimates.where("_salts > 1"))
    if not (n_hot_keys := hot_keys.count()):
        return left.join(prevent_broadcast(right), keys, how)
    hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
    n_salts = coalesce("_salts", lit(1))
    salted = left.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), n_salts)
    )
    replicated = right.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(prevent_broadcast(replicated.drop("_salts")), [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Broadcast-join the narrow `lookup` table if it is small, otherwise fall back to `salted_join`.

    The lookup is materialized and counted first, unless `at_most` gives an upper bound on its row count.
    """
    if at_most is None:
        lookup = materialize(lookup)
        at_most = lookup.count()
    if at_most <= BROADCAST_ROWS:
        return df.join(broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, spread_by, how)
