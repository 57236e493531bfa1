"""Look up read seeds in a reference index.

An ordinary seed is joined to all its occurrences. For a frequent seed, a few evenly spaced occurrences are sampled
to estimate how well the read aligns elsewhere. Every occurrence near an *anchor*, a unique match of the read or
its mate, is also included, so the repeat copy that a pair came from is never missed.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, min_by, xxhash64

from strandline.align.index import Index
from strandline.operators.hits import FRAGMENT_KEY
from strandline.operators.seed_runs import pack_runs, unpack_runs
from strandline.operators.seeds import (
    filter_match_endpoints,
    read_seeds,
    seed_hits,
    with_diagonal,
)
from strandline.options import SeededOptions
from strandline.plans.intervals import incremental_coverage, overlap_join
from strandline.plans.lookups import BucketLookup
from strandline.plans.workspace import (
    CO_PARTITIONED,
    broadcast_if_small,
    run_concurrently,
    materialize_table,
    materialize_with,
    prevent_broadcast,
)

STRAND_KEY = ["read_id", "contig_id", "is_rev"]
READ_BLOCK_SIZE = 1 << 16
"""The seeds of a longer sequence are partitioned across tasks in blocks of this many bases."""
MAX_BROADCAST_READ_BASES = 100_000
BUCKET_JOIN_SETTINGS = CO_PARTITIONED | {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true"
}

_READ_COLUMNS = ["read_id", "read_len"]
_SEED_HIT_COLUMNS = [*STRAND_KEY, "read_len", "diagonal", "q"]


class SeedHits(NamedTuple):
    rows: DataFrame
    n_rows: int
    """Approximate row count, used to size downstream steps. In repeats it grows faster than the number of reads."""


def join_bucketed_seeds(reads: DataFrame, index: Index) -> DataFrame:
    """Return `seed_hits` rows for ordinary seeds. Under `BUCKET_JOIN_SETTINGS`, only runs of read seeds are shuffled."""
    lookup = BucketLookup(
        index.ordinary, ["lane"], index.n_buckets, index.demand.n_tasks
    )
    pack, unpack = (
        partial(func, keep=_READ_COLUMNS, k=index.seed_len)
        for func in (pack_runs, unpack_runs)
    )
    joined = lookup.join(
        reads.select(*_READ_COLUMNS, "bases"),
        ["seed", "lane"],
        ["read_id"],
        pack=pack,
        unpack=unpack,
    )
    return with_diagonal(joined, index.seed_len)


def _ordinary_hits(reads: DataFrame, index: Index) -> DataFrame:
    """Return the match endpoints of ordinary seeds. Read seeds are broadcast for small inputs, such as a micro-batch."""
    k = index.seed_len
    n_bases = index.demand.n_bases
    columns = [*_SEED_HIT_COLUMNS, "offset", "opens", "closes"]
    if n_bases <= MAX_BROADCAST_READ_BASES:
        hits = seed_hits(
            read_seeds(reads, _READ_COLUMNS, k), index.ordinary, k, n_bases
        )
        return materialize_table(
            filter_match_endpoints(hits).select(columns), "seed-hits"
        )
    hits = filter_match_endpoints(join_bucketed_seeds(reads, index))
    return materialize_with(hits.select(columns), "seed-hits", BUCKET_JOIN_SETTINGS)


def _select_frequent_seeds(reads: DataFrame, index: Index) -> DataFrame:
    """Select the rarest frequent seed starting in each k-base window of a read. `repeat_bases` covers all frequent seeds."""
    k = index.seed_len
    read_columns = [*_READ_COLUMNS, "fragment", "mate"]
    seeds = read_seeds(reads, read_columns, k).join(
        broadcast_if_small(index.frequent, index.n_frequent), "seed"
    )
    rarest_seed = min_by(
        expr("2 * seed + int(read_flipped)"), expr(f"occurrences * {k} + offset % {k}")
    )
    rarest_per_tile = (
        seeds.groupBy(*read_columns, expr(f"int(offset DIV {k}) AS tile"))
        .agg(
            rarest_seed.alias("oriented"),
            expr(f"min(occurrences * {k} + offset % {k}) AS rarity"),
            F.min("offset").alias("start"),
            F.max("offset").alias("last"),
        )
        .withColumn("block", expr(f"start DIV {READ_BLOCK_SIZE}"))
        .withColumn("end", expr(f"least(last + {k}, (block + 1) * {READ_BLOCK_SIZE})"))
        .withColumn(
            "repeat_bases", incremental_coverage(["read_id", "block"], ("start", "end"))
        )
    )
    seed_exprs = (
        f"int(tile * {k} + rarity % {k}) AS offset",
        "oriented DIV 2 AS seed",
        "oriented % 2 = 1 AS read_flipped",
    )
    return materialize_table(
        rarest_per_tile.selectExpr(
            *read_columns, *seed_exprs, f"rarity DIV {k} AS occurrences", "repeat_bases"
        ),
        "frequent-seeds",
    )


def _sample_seed_occurrences(
    seeds: DataFrame, occurrences: DataFrame, k: int, n_samples: int
) -> DataFrame:
    """Sample evenly spaced occurrences of each seed. A fragment's seeds share one offset, so they pick the same copies."""
    quantile_expr = f"(shiftrightunsigned(fragment, 32) / {2**32}D + nth) / {n_samples}"
    return (
        seeds.withColumn("nth", explode(lit(list(range(n_samples)))))
        .withColumn("copy_no", expr(f"floor({quantile_expr} * occurrences)"))
        .withColumn("repeat_bases", expr("if(nth = 0, repeat_bases, 0)"))
        .join(occurrences, ["seed", "copy_no"])
        .transform(with_diagonal, k)
    )


def _anchored_ranges(
    seeds: DataFrame, hits: DataFrame, reads: DataFrame, options: SeededOptions
) -> DataFrame:
    """Return (fragment, contig_id, mate, stretch, is_rev, low, width): the diagonal ranges predicted by anchors.

    A mate's anchors apply to the read's first stretch. The read's own anchors apply to the same and adjacent
    stretches, except with banded alignment, which already covers everything next to an anchor.
    """
    drift = options.max_drift + 1
    reach = options.anchor_reach + 1
    reads_with_repeats = reads.select("read_id", "fragment", "mate").join(
        seeds, "fragment", "semi"
    )
    anchors = (
        hits.join(reads_with_repeats, "read_id")
        .groupBy("fragment", "mate", "offset")
        .agg(
            count("*").alias("n"),
            *[F.min(name).alias(name) for name in ["contig_id", "is_rev", "diagonal"]],
        )
        .where("n = 1")
        .withColumn("stretch", expr(f"offset DIV {options.max_chain_gap + 1}"))
    )

    def build_range_expr(mate: str, stretch: str, is_rev: str, width: int) -> str:
        return f"{mate}, {stretch}, {is_rev}, (floor(diagonal / {width}) - 1) * {width}, {3 * width}"

    range_exprs = [
        build_range_expr("mate", f"stretch + {step}", "is_rev", drift)
        for step in (-1, 0, 1)
        if options.piecewise
    ]
    range_exprs += [
        build_range_expr("3 - mate", "0L", is_rev, reach)
        for is_rev in ("false", "true")
    ]
    stack_expr = f"stack({len(range_exprs)}, {', '.join(range_exprs)}) AS (mate, stretch, is_rev, low, width)"
    return (
        anchors.selectExpr("fragment", "contig_id", stack_expr)
        .where("stretch >= 0 AND mate < 3")
        .distinct()
    )


def _find_anchored_occurrences(
    seeds: DataFrame, ranges: DataFrame, occurrences: DataFrame, options: SeededOptions
) -> DataFrame:
    """Find each seed's occurrences within its read's anchored ranges using a range join, regardless of seed frequency."""
    k = options.seed_len
    search_intervals = (
        seeds.withColumn("stretch", expr(f"offset DIV {options.max_chain_gap + 1}"))
        .join(prevent_broadcast(ranges), ["fragment", "mate", "stretch"])
        .withColumn(
            "first",
            expr(f"greatest(low + if(is_rev, read_len - {k} - offset, offset), 0)"),
        )
        .withColumns(
            {"beyond": expr("first + width"), "flipped": expr("read_flipped != is_rev")}
        )
    )
    occurrence_intervals = occurrences.withColumn("pos_end", col("pos") + 1)
    matches = overlap_join(
        search_intervals,
        ("first", "beyond"),
        occurrence_intervals,
        ("pos", "pos_end"),
        ["seed", "contig_id", "flipped"],
    )
    return with_diagonal(matches, k).withColumn("repeat_bases", lit(0))


def find_indexed_hits(
    reads: DataFrame, index: Index, options: SeededOptions
) -> SeedHits:
    """Return the first and last seed hit of every exact match.

    Each selected occurrence of a frequent seed is a separate match, with the seed's occurrence count as
    `seed_copies`; other hits have 0. Summed over a read, `repeat_bases` counts the bases covered by frequent seeds.
    """
    if index.seed_len != options.seed_len:
        raise ValueError(
            f"the index has seeds of length {index.seed_len}, but the options ask for {options.seed_len}"
        )
    ordinary_exprs = [
        *_SEED_HIT_COLUMNS,
        "opens",
        "closes",
        "0L AS repeat_bases",
        "0L AS seed_copies",
    ]
    if not index.n_repetitive:
        hits = _ordinary_hits(reads, index)
        return SeedHits(hits.selectExpr(*ordinary_exprs), hits.count())
    reads = reads.withColumn("fragment", xxhash64(*FRAGMENT_KEY))
    searches = partial(_ordinary_hits, reads, index), partial(
        _select_frequent_seeds, reads, index
    )
    hits, seeds = run_concurrently(reads.sparkSession, *searches)
    occurrences = broadcast_if_small(index.copies, index.n_repetitive)
    columns = [*_SEED_HIT_COLUMNS, "repeat_bases", "occurrences"]
    frequent_hits = _sample_seed_occurrences(
        seeds, occurrences, options.seed_len, options.repeat_copies
    ).select(columns)
    if options.piecewise or index.demand.has_mates:
        ranges = _anchored_ranges(seeds, hits, reads, options)
        frequent_hits = frequent_hits.union(
            _find_anchored_occurrences(seeds, ranges, occurrences, options).select(
                columns
            )
        )
    deduplicated = frequent_hits.groupBy(*_SEED_HIT_COLUMNS, "occurrences").agg(
        F.sum("repeat_bases").alias("repeat_bases")
    )
    all_hits = hits.selectExpr(*ordinary_exprs).union(
        deduplicated.selectExpr(
            *_SEED_HIT_COLUMNS, "true", "true", "repeat_bases", "occurrences"
        )
    )
    return SeedHits(all_hits, hits.count())
