"""Extract and join read and reference seeds: k-mers encoded as 64-bit integers.

A seed is a canonical k-mer, the smaller of a k-mer and its reverse complement, at two bits per base. `flipped` is
true if it is the reverse complement. Equal seeds with different `flipped` values match on opposite strands.
`flanks` encodes the bases before and after the seed, in the seed's orientation, as two octal digits.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    conv,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)

from strandline.functions.bases import split_into_chunks, normalise, reverse_complement
from strandline.operators.reference import overlapping_tiles
from strandline.plans.ordering import top_n_per_group
from strandline.plans.workspace import broadcast_if_small, prevent_broadcast
from strandline.sources.fasta import TILE_SIZE

SEED_LEN = 19
MAX_OCCURRENCES = 500
BASES_PER_WORD = 31
_NO_BASE = 4
# `flanks` value for an isolated seed, so that each of its hits both starts and ends a match.
NO_FLANKS = 8 * _NO_BASE + _NO_BASE
_SAMPLE_ONE_IN = 16
# Masks that select alternating groups of 2, 4, 8, 16 and 32 bits.
_ALTERNATING_BIT_MASKS = {
    2: 0x3333333333333333,
    4: 0x0F0F0F0F0F0F0F0F,
    8: 0x00FF00FF00FF00FF,
    16: 0x0000FFFF0000FFFF,
    32: 0x00000000FFFFFFFF,
}


class StoredSeeds(NamedTuple):
    """Reference seeds of length `k`, split into `ordinary` seeds and the occurrences (`copies`) of `frequent` seeds."""

    k: int
    ordinary: DataFrame
    copies: DataFrame
    frequent: DataFrame


def seeds_per_word(k: int) -> int:
    """Return the number of seeds that fit in a packed word, including both flanking bases."""
    return BASES_PER_WORD - k - 1


def with_other_strand(rows: DataFrame, code: str, n_bases: int, name: str) -> DataFrame:
    """Add the reverse complement of the `n_bases` encoded in `code` by swapping progressively larger bit groups."""
    rows = rows.withColumn(name, expr(f"~{code}"))
    for bits, mask in _ALTERNATING_BIT_MASKS.items():
        swapped = f"(shiftrightunsigned({name}, {bits}) & {mask}L) | shiftleft({name} & {mask}L, {bits})"
        rows = rows.withColumn(name, expr(swapped))
    return rows.withColumn(name, shiftrightunsigned(name, 64 - 2 * n_bases))


def _words(
    chunks: DataFrame, keep: Sequence[str], step: int, min_len: int
) -> DataFrame:
    """Encode 31 bases every `step` positions as `forward`, `backward` (reverse complement) and `unclear` (N bitmask).

    The columns are non-nullable because null checks would make the generated code too large to compile.
    """
    last_offset = f"least(length(digits) - 1 - {min_len}, {TILE_SIZE - 1})"
    return (
        chunks.selectExpr(*keep, "start", "translate(text, 'ACGT', '0123') AS digits")
        .selectExpr(
            "*", f"explode(sequence(0, greatest({last_offset}, 0), {step})) AS at"
        )
        .selectExpr(
            *keep,
            "start",
            "at",
            f"rpad(substr(digits, at + 1, {BASES_PER_WORD}), {BASES_PER_WORD}, 'N') AS word",
        )
        .selectExpr(
            *keep,
            "start",
            "at",
            "nvl(bigint(conv(replace(word, 'N', '0'), 4, 10)), 0) AS forward",
            "if(contains(word, 'N'), nvl(bigint(conv(translate(word, '123N', '0001'), 2, 10)), 0), 0) AS unclear",
        )
        .transform(with_other_strand, "forward", BASES_PER_WORD, "backward")
    )


def _extract_seeds(
    chunks: DataFrame, keep: Sequence[str], lengths: Sequence[int]
) -> DataFrame:
    """Extract seeds at the `TILE_SIZE` positions from `start`. The normalised `text` begins one base earlier.

    Text is parsed once per word. Seeds are then extracted with bit shifts and masks, so everything
    runs in generated code.
    """
    step = seeds_per_word(max(lengths))
    words = _words(chunks, keep, step, min(lengths))
    return seeds_at_shifts(
        words.selectExpr("*", f"explode(sequence(0, {step - 1})) AS shift"),
        keep,
        lengths,
    )


def seeds_at_shifts(
    words: DataFrame,
    keep: Sequence[str],
    lengths: Sequence[int],
    palindromes_twice: bool = False,
) -> DataFrame:
    """Extract the seeds at offset `shift` in each row's word, not counting its leading flank base."""
    n_trailing = f"({BASES_PER_WORD - 1} - seed_len - shift)"
    mask = "(shiftleft(1L, 2 * seed_len) - 1)"

    def base_at_sql(offset_from_end: str) -> str:
        code = f"(shiftright(forward, 2 * ({offset_from_end})) & 3) ^ if(flipped, 3, 0)"
        return f"if(shiftright(unclear, {offset_from_end}) & 1 = 1, {_NO_BASE}, {code})"

    # `n_trailing` bases of the word follow the seed. A flipped seed has its flanks complemented and swapped.
    left_flank = base_at_sql(f"{n_trailing} + seed_len")
    right_flank = base_at_sql(f"{n_trailing} - 1")
    flipped = (
        "explode(array_distinct(array(other < own, other <= own)))"
        if palindromes_twice
        else "other < own"
    )
    return (
        words.withColumn(
            "seed_len",
            lit(lengths[0]) if len(lengths) == 1 else explode(lit(list(lengths))),
        )
        .where(
            f"at + shift < {TILE_SIZE} AND shiftright(unclear, {n_trailing}) & (shiftleft(1L, seed_len) - 1) = 0"
        )
        .selectExpr(
            "*",
            f"shiftright(forward, 2 * {n_trailing}) & {mask} AS own",
            f"shiftright(backward, 2 * shift + 2) & {mask} AS other",
        )
        .selectExpr("*", f"{flipped} AS flipped")
        .selectExpr(
            *keep,
            "start + at + shift AS pos",
            "least(own, other) AS seed",
            "flipped",
            f"int({left_flank} * if(flipped, 1, 8) + {right_flank} * if(flipped, 8, 1)) AS flanks",
            "seed_len",
            "other = own AS palindrome",
            "start + at AS word_start",
        )
    )


def _tile_pieces(tiles: DataFrame, contig: Sequence[str], k: int) -> DataFrame:
    chunk_cols = {
        "start": col("tile_start"),
        "text": normalise(expr("lpad(before, 1, 'N') || bases || after")),
    }
    return overlapping_tiles(tiles, contig, after=k, before=1).withColumns(chunk_cols)


def tile_words(tiles: DataFrame, contig: Sequence[str], k: int) -> DataFrame:
    """Encode tiles as overlapping words that cover each seed exactly once."""
    return _words(_tile_pieces(tiles, contig, k), contig, seeds_per_word(k), k)


def detailed_tile_seeds(
    tiles: DataFrame, lengths: Sequence[int], contig: Sequence[str] = ("contig",)
) -> DataFrame:
    """Like `tile_seeds`, but for several lengths in one pass, adding `seed_len`, `palindrome` and `word_start`."""
    return _extract_seeds(_tile_pieces(tiles, contig, max(lengths)), contig, lengths)


def tile_seeds(
    tiles: DataFrame, k: int = SEED_LEN, contig: Sequence[str] = ("contig",)
) -> DataFrame:
    """Return (contig, pos, seed, flipped, flanks) for every unambiguous k-mer, including those spanning tiles."""
    return detailed_tile_seeds(tiles, [k], contig).drop(
        "seed_len", "palindrome", "word_start"
    )


def read_words(reads: DataFrame, keep: Sequence[str], k: int) -> DataFrame:
    """Encode normalised read `bases` of any length as overlapping words that cover each seed exactly once."""
    padded = f"right(nvl(get(parts, i - 1), 'N'), 1) || part || left(nvl(get(parts, i + 1), ''), {k})"
    parts = when(octet_length("bases") <= TILE_SIZE, array("bases")).otherwise(
        split_into_chunks("bases", TILE_SIZE)
    )
    chunks = (
        reads.select(*keep, parts.alias("parts"))
        .selectExpr(
            *keep, f"posexplode(transform(parts, (part, i) -> {padded})) AS (nth, text)"
        )
        .withColumn("start", col("nth") * TILE_SIZE)
    )
    return _words(chunks, keep, seeds_per_word(k), k)


def as_read_seeds(seeds: DataFrame, keep: Sequence[str]) -> DataFrame:
    return seeds.selectExpr(
        *keep,
        "pos AS offset",
        "seed",
        "flipped AS read_flipped",
        "flanks AS read_flanks",
    )


def read_seeds(reads: DataFrame, keep: Sequence[str], k: int = SEED_LEN) -> DataFrame:
    """Return (*keep, offset, seed, read_flipped, read_flanks) for normalised read `bases` of any length.

    A palindromic seed (its own reverse complement) is emitted twice so that it matches on both strands.
    """
    words = read_words(reads, keep, k).selectExpr(
        "*", f"explode(sequence(0, {seeds_per_word(k) - 1})) AS shift"
    )
    return as_read_seeds(
        seeds_at_shifts(words, keep, [k], palindromes_twice=k % 2 == 0), keep
    )


def decode_seed(seed_col: str = "seed", k: int = SEED_LEN) -> Column:
    return expr(f"translate(lpad(conv({seed_col}, 10, 4), {k}, '0'), '0123', 'ACGT')")


def encode_seed(bases: Column) -> Column:
    """Encode up to 31 unambiguous upper-case bases as a long."""
    return conv(translate(bases, "ACGT", "0123"), 4, 10).cast("long")


def expand_reverse_complements(
    seeds: DataFrame, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return (*group_cols, seed) rows for each seed and its reverse complement."""
    revcomp = encode_seed(reverse_complement(decode_seed(k=k)))
    return seeds.select(
        *group_cols, explode(array_distinct(array("seed", revcomp))).alias("seed")
    )


def exclude_seeds(seeds: DataFrame, excluded: DataFrame, k: int) -> DataFrame:
    """Remove `excluded` reference seeds (from `expand_reverse_complements`) and clear their neighbours' adjoining flanks."""
    prev_seed = f"shiftleft(bigint(flanks DIV 8), {2 * k - 2}) | shiftright(seed, 2)"
    next_seed = f"(shiftleft(seed, 2) & {4**k - 1}L) | (flanks % 4)"
    left_flank = f"if(_previous IS NULL, flanks DIV 8, {_NO_BASE})"
    right_flank = f"if(_following IS NULL, flanks % 8, {_NO_BASE})"
    group_cols = excluded.columns[:-1]
    filtered = seeds.join(excluded, excluded.columns, "anti")
    for flag_col, neighbour in [("_previous", prev_seed), ("_following", next_seed)]:
        exclusion_flags = excluded.select(
            *group_cols, col("seed").alias("_neighbour"), lit(True).alias(flag_col)
        )
        filtered = filtered.withColumn("_neighbour", expr(neighbour)).join(
            exclusion_flags, [*group_cols, "_neighbour"], "left"
        )
    return filtered.withColumn(
        "flanks", expr(f"int({left_flank} * 8 + {right_flank})")
    ).select(seeds.columns)


def estimate_frequent_seeds(
    seeds: DataFrame, position_cols: Sequence[str], min_occurrences: int
) -> DataFrame:
    """Return reference seeds estimated to occur at least `min_occurrences` times.

    Rows are sampled by a hash of `position_cols` to avoid shuffling the long tail of rare seeds.
    """
    sampling_factor = min(_SAMPLE_ONE_IN, -(-min_occurrences // 4))
    counts = (
        seeds.where(pmod(xxhash64(*position_cols), lit(sampling_factor)) == 0)
        .groupBy("seed")
        .count()
    )
    return counts.where(f"count * {sampling_factor} >= {min_occurrences}").drop("count")


def drop_repetitive_seeds(
    seeds: DataFrame, limit: int = MAX_OCCURRENCES, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop seeds with more than `limit` occurrences in their group. The filter is exact and takes one shuffle.

    Spark also applies the row limit before the shuffle, so even a seed that makes up a third of the
    reference shuffles only limit + 1 rows from each task.
    """
    seed_window = Window.partitionBy(*group_cols, "seed").orderBy("pos")
    unbounded_window = seed_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counted = top_n_per_group(
        seeds, [*group_cols, "seed"], ["pos"], limit + 1
    ).withColumn("seen", count("*").over(unbounded_window))
    return counted.where(col("seen") <= limit).drop("seen")


def seed_hits(
    query_seeds: DataFrame,
    ref_seeds: DataFrame,
    k: int,
    n_read_seeds: int | None = None,
) -> DataFrame:
    """Join read seeds, which must include `read_len`, with reference seeds.

    Adds `is_rev`, `q` (the seed's start on the forward-oriented read) and `diagonal` (that read's
    implied start on the contig). If `n_read_seeds` is given and small, as in a streaming batch,
    the read seeds are broadcast to avoid shuffling the reference.
    """
    query_seeds = (
        prevent_broadcast(query_seeds)
        if n_read_seeds is None
        else broadcast_if_small(query_seeds, n_read_seeds)
    )
    return with_diagonal(ref_seeds.join(query_seeds, "seed"), k)


def with_diagonal(pairs: DataFrame, k: int) -> DataFrame:
    """Add `is_rev`, `q` and `diagonal` to matched pairs of read and reference seeds. See `seed_hits`."""
    return (
        pairs.withColumn("is_rev", expr("read_flipped != flipped"))
        .withColumn("q", expr(f"if(is_rev, read_len - {k} - offset, offset)"))
        .withColumn("diagonal", expr("pos - q"))
    )


def filter_match_endpoints(hits: DataFrame) -> DataFrame:
    """Keep hits that start (`opens`) or end (`closes`) a run of consecutive hits along the contig, or both.

    The check needs only each hit's own flanks, so most hits are discarded within the join.
    """
    is_left_end, is_right_end = (
        f"read_flanks {digit_op} != flanks {digit_op} OR flanks {digit_op} = {_NO_BASE}"
        for digit_op in ("DIV 8", "% 8")
    )
    flagged_hits = hits.selectExpr(
        "*",
        f"if(flipped, {is_right_end}, {is_left_end}) AS opens",
        f"if(flipped, {is_left_end}, {is_right_end}) AS closes",
    )
    return flagged_hits.where("opens OR closes")


def lacks_flank() -> Column:
    """Return whether a reference seed has a neighbour that is ambiguous, outside the contig, or excluded."""
    return expr(f"{_NO_BASE} IN (flanks DIV 8, flanks % 8)")


def drop_single_seed_matches(endpoints: DataFrame) -> DataFrame:
    """Drop `filter_match_endpoints` rows with a mismatch on both flanks, which is typical of random hits."""
    return endpoints.where(expr("NOT (opens AND closes)") | lacks_flank())
