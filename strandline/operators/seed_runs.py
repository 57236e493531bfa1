"""Pack runs of consecutive read or reference seeds into single rows to reduce shuffle size.

A seed's `lane` is its minimizer bucket, derived from the minimum hash of its m-mers on either strand.
Equal seeds share a minimizer, so an index can be bucketed by `lane`. Adjacent seeds usually share one too,
so each run (super-k-mer) is shuffled as one packed word and unpacked only in its target partition.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from strandline.operators.seeds import (
    BASES_PER_WORD,
    as_read_seeds,
    read_words,
    seeds_at_shifts,
    seeds_per_word,
    tile_words,
    with_diagonal,
    with_other_strand,
)
from strandline.plans.workspace import parallelism, prevent_broadcast
from strandline.sources.fasta import TILE_SIZE

# Shorter minimizers give longer runs, but fewer distinct keys to balance across buckets.
MINIMIZER_LEN = 9
N_LANES = 1 << 16
# Sorting or counting this many seeds takes about 100 MB.
SEEDS_PER_TASK = 1_000_000


def _ranks(
    forward_col: str, revcomp_col: str, n_bases: int, starts: range, m: int
) -> list[str]:
    """Build SQL for the `rank<start>` columns: the canonical m-mer hash at each start in `n_bases` encoded bases."""
    forward_mmers = [
        f"shiftright({forward_col}, {2 * (n_bases - start - m)}) & {4**m - 1}L"
        for start in starts
    ]
    revcomp_mmers = [
        f"shiftright({revcomp_col}, {2 * start}) & {4**m - 1}L" for start in starts
    ]
    return [
        f"hash(least({a}, {b})) AS rank{start}"
        for start, a, b in zip(starts, forward_mmers, revcomp_mmers)
    ]


def _minimizer_sql(start: int, k: int, m: int) -> str:
    """Build SQL for a seed's minimizer, nesting `least` from fixed pivots so adjacent seeds share subexpressions."""
    width = k - m + 1
    pivot = start + -start % width
    sides = filter(None, [range(pivot - 1, start - 1, -1), range(pivot, start + width)])
    nested_least = partial(reduce, "least({}, {})".format)
    return nested_least(nested_least(f"rank{pos}" for pos in side) for side in sides)


def with_minimizer_bucket(seeds: DataFrame, k: int) -> DataFrame:
    m = min(MINIMIZER_LEN, k)
    both_strands = with_other_strand(seeds, "seed", k, "turned")
    hashed = both_strands.selectExpr(
        "*", *_ranks("seed", "turned", k, range(k - m + 1), m)
    )
    return hashed.selectExpr(
        *seeds.columns, f"{_minimizer_sql(0, k, m)} & {N_LANES - 1} AS lane"
    )


def _with_invalid_seed_mask(words: DataFrame, k: int) -> DataFrame:
    """Add `barred`, a bitmask of k-mers that are ambiguous or start in the next tile, indexed from the word's end."""
    words = words.withColumn("barred", col("unclear"))
    covered = 1
    while covered < k:
        step = min(covered, k - covered)
        words = words.withColumn("barred", expr(f"barred | shiftright(barred, {step})"))
        covered = covered + step
    next_tile_mask = (
        f"shiftleft(1L, greatest(at - {TILE_SIZE - 1 - seeds_per_word(k)}, 0)) - 1"
    )
    return words.withColumn("barred", expr(f"barred | ({next_tile_mask})"))


def _pack_runs(words: DataFrame, keep: Sequence[str], k: int) -> DataFrame:
    """Return (*keep, lane, word, shape) for each run of seeds that share a minimizer.

    `word` encodes the run's bases plus one flanking base on each side. `shape` packs, from high to low bits,
    the run's offset, its seed count, and ambiguity flags for the left and right flanks.
    Seeds are indexed from the end of the word: `rest` is the number of bases after a seed's right flank.
    """
    m, n = min(MINIMIZER_LEN, k), seeds_per_word(k)
    minimizer_cols = [f"minimizer{i}" for i in range(n)]
    change_bits = [
        f"if({a} = {b}, 0L, {4 << i}L)"
        for i, (a, b) in enumerate(pairwise(minimizer_cols))
    ]
    run_ends = " | ".join(
        [f"{2 + (2 << n)}L", "(barred ^ shiftleft(barred, 1))", *change_bits]
    )
    preceding_ends = "shiftright(run_ends, rest + 2)"
    word_cols = [*keep, "start", "at", "forward", "unclear", "barred"]
    return (
        _with_invalid_seed_mask(words, k)
        .selectExpr(
            *word_cols,
            *_ranks(
                "forward", "backward", BASES_PER_WORD, range(1, BASES_PER_WORD - m), m
            ),
        )
        .selectExpr(
            *word_cols,
            *[
                f"{_minimizer_sql(n - i, k, m)} AS {name}"
                for i, name in enumerate(minimizer_cols)
            ],
        )
        .selectExpr("*", f"{run_ends} AS run_ends")
        .selectExpr(
            "*", f"posexplode(array({', '.join(minimizer_cols)})) AS (rest, minimizer)"
        )
        .where("getbit(run_ends & ~barred, rest + 1) = 1")
        .selectExpr(
            "*", f"bit_count({preceding_ends} ^ ({preceding_ends} - 1)) AS n_seeds"
        )
        .selectExpr(
            *keep,
            f"minimizer & {N_LANES - 1} AS lane",
            f"shiftright(forward, 2 * rest) & (shiftleft(1L, 2 * (n_seeds + {k + 1})) - 1) AS word",
            f"""shiftleft(bigint(start + at + {n} - rest - n_seeds), 7) + 4 * n_seeds
                + 2 * getbit(unclear, rest + n_seeds + {k}) + getbit(unclear, rest) AS shape""",
        )
    )


def _unpack_runs(
    runs: DataFrame, keep: Sequence[str], k: int, palindromes_twice: bool
) -> DataFrame:
    words = (
        runs.selectExpr("*", "int(shiftright(shape, 2) & 31) AS n_seeds")
        .selectExpr("*", f"{BASES_PER_WORD - 1 - k} - n_seeds AS rest")
        .selectExpr(
            *keep,
            "lane",
            "n_seeds",
            "int(shiftright(shape, 7)) AS start",
            "0 AS at",
            "shiftleft(word, 2 * rest) AS forward",
            f"shiftleft(shape & 2, {BASES_PER_WORD - 2}) | shiftleft(shape & 1, rest) AS unclear",
        )
    )
    shifted = with_other_strand(words, "forward", BASES_PER_WORD, "backward")
    shifted = shifted.selectExpr("*", "explode(sequence(0, n_seeds - 1)) AS shift")
    return seeds_at_shifts(shifted, [*keep, "lane"], [k], palindromes_twice)


def pack_runs(reads: DataFrame, keep: Sequence[str], k: int) -> DataFrame:
    """Pack the reads' normalised `bases` into seed runs."""
    return _pack_runs(read_words(reads, keep, k), keep, k)


def unpack_runs(runs: DataFrame, keep: Sequence[str], k: int) -> DataFrame:
    """Unpack read runs into `read_seeds` rows with an additional `lane` column."""
    return as_read_seeds(
        _unpack_runs(runs, keep, k, palindromes_twice=k % 2 == 0), [*keep, "lane"]
    )


def pack_tile_runs(tiles: DataFrame, contig: Sequence[str], k: int) -> DataFrame:
    """Pack tiled sequences into seed runs."""
    return _pack_runs(tile_words(tiles, contig, k), contig, k)


def unpack_tile_runs(runs: DataFrame, contig: Sequence[str], k: int) -> DataFrame:
    """Unpack tile runs into `tile_seeds` rows with an additional `lane` column."""
    seeds = _unpack_runs(runs, contig, k, palindromes_twice=False)
    return seeds.selectExpr(
        *contig, "bigint(pos) AS pos", "seed", "flipped", "flanks", "lane"
    )


def repartition_by_minimizer(runs: DataFrame, n_seeds: int) -> DataFrame:
    """Co-locate equal seeds, using enough partitions to sort `n_seeds` without spilling."""
    return runs.repartition(
        max(parallelism(runs.sparkSession), min(n_seeds // SEEDS_PER_TASK, N_LANES)),
        "lane",
    )


def max_base_count(*dfs: DataFrame) -> int:
    """Return the largest total length of `bases` among the DataFrames."""
    totals = [df.selectExpr("nvl(sum(octet_length(bases)), 0)") for df in dfs]
    return max(total for [total] in reduce(DataFrame.union, totals).collect())


def tile_seeds_by_minimizer(
    tiles: DataFrame, contig: Sequence[str], k: int, n_seeds: int
) -> DataFrame:
    """Return `tile_seeds` rows, partitioned with `repartition_by_minimizer`."""
    return unpack_tile_runs(
        repartition_by_minimizer(pack_tile_runs(tiles, contig, k), n_seeds), contig, k
    )


def read_seeds_by_minimizer(
    reads: DataFrame, keep: Sequence[str], k: int, n_seeds: int
) -> DataFrame:
    """Return `read_seeds` rows, partitioned with `repartition_by_minimizer`."""
    return unpack_runs(
        repartition_by_minimizer(pack_runs(reads, keep, k), n_seeds), keep, k
    )


def join_copartitioned_seeds(
    query_seeds: DataFrame, ref_seeds: DataFrame, k: int
) -> DataFrame:
    """Like `seed_hits`, but for seeds co-partitioned by minimizer. Needs no further shuffle under `CO_PARTITIONED`."""
    return with_diagonal(
        ref_seeds.join(prevent_broadcast(query_seeds), ["lane", "seed"]), k
    )
