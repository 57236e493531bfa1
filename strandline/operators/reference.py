"""Reference genome operators over a contig dictionary and sequence tiles, avoiding whole-contig rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    first,
    inline,
    lag,
    lit,
    posexplode,
    struct,
    when,
)

from strandline.functions.bases import (
    split_into_chunks,
    count_ambiguous,
    normalise,
    reverse_complement_iupac,
)
from strandline.functions.common import concat_ordered
from strandline.plans.intervals import Bounds, overlap_join
from strandline.plans.ordering import with_prefix_aggregates
from strandline.plans.workspace import materialize, spread
from strandline.sources.fasta import TILE_SIZE

# Standard column names for the bounds of an alignment and of its reference search window.
REF_BOUNDS = ("ref_start", "ref_end")
WINDOW_BOUNDS = ("window_start", "window_end")
# Contig types included in each reference analysis set.
REFERENCE_SETS = {
    "primary": ["primary"],
    "with_alt": ["primary", "alt"],
    "with_decoy": ["primary", "decoy"],
    "full": ["primary", "alt", "decoy", "allele"],
}
_PAGE_SIZE = 16_384


def with_alt_flag(
    df: DataFrame, placements: DataFrame | None, contig: str = "contig"
) -> DataFrame:
    """Add `is_alt`, true if the row's contig is listed in `placements`, even if it is unplaced."""
    if placements is None:
        return df.withColumn("is_alt", lit(False))
    alt_contigs = (
        placements.select(col("alt_contig").alias(contig))
        .distinct()
        .withColumn("is_alt", lit(True))
    )
    return df.join(alt_contigs, contig, "left").withColumn(
        "is_alt", col("is_alt").isNotNull()
    )


def with_offsets(contigs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add `contig_no` and `base_offset`: the count and cumulative length of the preceding contigs."""
    return with_prefix_aggregates(
        contigs,
        group_cols,
        ["contig_id"],
        {"contig_no": lit(1), "base_offset": col("contig_len")},
    )


def normalised_tiles(tiles: DataFrame) -> DataFrame:
    return tiles.withColumn("bases", normalise("bases"))


def split_into_tiles(sequences: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Split `bases` into tiles so that long sequences support the same interval lookups as contigs."""
    chunks = sequences.select(
        *key_cols,
        posexplode(split_into_chunks("bases", TILE_SIZE)).alias("nth", "bases"),
    )
    return chunks.selectExpr(*key_cols, f"nth * {TILE_SIZE}L AS tile_start", "bases")


def with_bases(
    df: DataFrame,
    tiles: DataFrame,
    row_key: Sequence[str],
    bounds: Bounds,
    output_col: str = "ref",
    contig: Sequence[str] = ("contig",),
) -> DataFrame:
    """Add the bases of each row's interval, clipped to the contig. `row_key` must be unique."""

    def join_tiles(requests: DataFrame) -> DataFrame:
        return requests.join(
            tiles.select(*contig, "tile_start", "bases"),
            [*contig, "tile_start"],
            "left",
        )

    return with_bases_from_tiles(
        df, join_tiles, TILE_SIZE, row_key, bounds, output_col, contig
    )


def with_bases_from_tiles(
    df: DataFrame,
    lookup_tiles: Callable[[DataFrame], DataFrame],
    size: int,
    row_key: Sequence[str],
    bounds: Bounds,
    output_col: str,
    contig: Sequence[str],
) -> DataFrame:
    """Like `with_bases`, but for tiles of any `size`, whose `bases` are added by `lookup_tiles`.

    Each row is exploded into one request per overlapping tile, and only the first carries the full row.
    The result is repartitioned by `row_key` so that high-coverage tiles do not skew downstream stages.
    """
    start, end = bounds
    first_tile = f"greatest({start}, 0L) DIV {size}"
    tile_starts = expr(
        f"sequence({first_tile} * {size}, greatest({first_tile}, ({end} - 1) DIV {size}) * {size}, {size}L)"
    )
    requests = df.select(
        struct(*row_key).alias("_key"),
        struct("*").alias("_row"),
        *dict.fromkeys([*contig, start, end]),
        posexplode(tile_starts).alias("_nth", "tile_start"),
    ).withColumn("_row", expr("if(_nth = 0, _row, NULL)"))
    slice_sql = f"substr(bases, int(greatest({start} - tile_start, 0)) + 1, int({end} - greatest({start}, tile_start)))"
    return (
        spread(
            lookup_tiles(requests).selectExpr(
                "_key", "_row", "tile_start", f"string({slice_sql}) AS piece"
            ),
            "_key",
        )
        .groupBy("_key")
        .agg(
            first("_row", ignorenulls=True).alias("_row"),
            concat_ordered("piece", "tile_start").alias(output_col),
        )
        .select("_row.*", output_col)
    )


def padded_bases(bounds: Bounds, bases_col: str = "ref", pad_char: str = "N") -> Column:
    """Pad the output of `with_bases` with `pad_char` at positions outside the contig."""
    start, end = bounds
    return expr(
        f"rpad(repeat('{pad_char}', int(-least({start}, 0))) || {bases_col}, int({end} - {start}), '{pad_char}')"
    )


def overlapping_tiles(
    tiles: DataFrame, contig: Sequence[str], after: int, before: int = 0
) -> DataFrame:
    """Return tiles with flanking bases from the next tile in `after` and from the previous tile in `before`."""
    stack_rows = [
        "tile_start, 'bases', bases",
        f"tile_start - {TILE_SIZE}, 'after', left(bases, {after})",
    ]
    if before:
        stack_rows.append(f"tile_start + {TILE_SIZE}, 'before', right(bases, {before})")
    stack_sql = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (tile_start, role, text)"
    )
    pivot_exprs = [
        expr(f"nvl(max(if(role = '{role}', text, NULL)), '') AS {role}")
        for role in ["before", "bases", "after"]
    ]
    return (
        spread(tiles.selectExpr(*contig, stack_sql), *contig, "tile_start")
        .groupBy(*contig, "tile_start")
        .agg(*pivot_exprs)
        .where("bases != ''")
    )


def ambiguity_runs(tiles: DataFrame, contig: Sequence[str] = ("contig",)) -> DataFrame:
    """Return maximal runs of the same ambiguous base as (contig, run_start, run_len, letter).

    Only segments at a tile boundary can continue into another tile, so only those share a per-contig
    window partition. It holds at most two rows per thousand bases, and contigs are shorter than 2^31.
    """
    regex_matches = expr(
        r"regexp_extract_all(bases, r'(?s)[ACGTacgt]*+([^ACGTacgt])\1*+|.+', 0)"
    )
    segments = expr("""
        aggregate(stretches, array(named_struct('start', tile_start, 'end', tile_start, 'letter', 'A')),
            (found, text) -> array_append(found, named_struct(
                'start', element_at(found, -1).end + instr(text, right(text, 1)) - 1,
                'end', element_at(found, -1).end + length(text),
                'letter', right(text, 1))))""")
    partition_key = expr(
        f"if(start % {TILE_SIZE} = 0 OR end % {TILE_SIZE} = 0, -1, start)"
    )
    window = Window.partitionBy(*contig, "letter", "lane").orderBy("start")
    new_run_start = when(lag("end").over(window) == col("start"), None).otherwise(
        col("start")
    )
    return (
        tiles.where(col("bases").rlike("[^ACGTacgt]"))
        .withColumn("stretches", regex_matches)
        .select(*contig, inline(segments))
        .where("NOT contains('ACGTacgt', letter)")
        .withColumn("lane", partition_key)
        .withColumn("run_start", new_run_start)
        .withColumn("run_start", F.max("run_start").over(window))
        .groupBy(*contig, "letter", "lane", "run_start")
        .agg(expr("sum(end - start)").alias("run_len"))
        .select(*contig, "run_start", "run_len", "letter")
    )


def interval_sequences(
    intervals: DataFrame, bounds: Bounds, contigs: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Return both strands of each distinct interval, clipped to its contig, with `status` and `n_ambiguous`."""
    start, end = bounds
    key_cols = ["contig", start, end]
    status_sql = f"""CASE WHEN contig_len IS NULL THEN 'unknown_contig'
                      WHEN {start} >= least({end}, contig_len) THEN 'empty'
                      WHEN {end} > contig_len THEN 'clipped' ELSE 'ok' END"""
    has_bases = "status IN ('ok', 'clipped')"
    validated = (
        intervals.select(*key_cols)
        .distinct()
        .join(contigs, "contig", "left")
        .withColumn("status", expr(status_sql))
    )
    requests = validated.selectExpr(
        *key_cols,
        "status",
        f"if({has_bases}, {start}, 0) AS first",
        f"if({has_bases}, least({end}, contig_len), 0) AS last",
    )
    seq = expr(f"if({has_bases}, upper(ref), NULL)")
    sequences = with_bases(requests, tiles, key_cols, ("first", "last")).withColumn(
        "seq", seq
    )
    return sequences.select(
        *key_cols,
        "status",
        "seq",
        reverse_complement_iupac("seq").alias("rev_seq"),
        count_ambiguous("seq").cast("long").alias("n_ambiguous"),
    )


def build_reference_sets(
    contigs: DataFrame,
    tiles: DataFrame,
    placements: DataFrame,
    set_names: Sequence[str],
) -> DataFrame:
    """Return the contigs of the given analysis sets, with their index and base offset within each set."""
    unknown = sorted(set(set_names) - set(REFERENCE_SETS))
    if unknown:
        raise ValueError(
            f"unknown reference set {', '.join(unknown)}; choose from {', '.join(REFERENCE_SETS)}"
        )
    kind = expr("""
        CASE WHEN startswith(contig, 'HLA-') THEN 'allele' WHEN contains(contig, '_alt') THEN 'alt'
             WHEN endswith(contig, '_decoy') THEN 'decoy' ELSE 'primary' END""")
    matching_sets = array_compact(
        array(
            *[
                when(col("kind").isin(REFERENCE_SETS[name]), name)
                for name in set(set_names)
            ]
        )
    )
    ambiguous_counts = tiles.groupBy("contig").agg(
        F.sum(count_ambiguous("bases")).alias("n_ambiguous")
    )
    annotated_contigs = (
        with_alt_flag(contigs, placements)
        .join(ambiguous_counts, "contig")
        .withColumn("kind", kind)
    )
    return with_offsets(
        annotated_contigs.withColumn("set_name", explode(matching_sets)), ["set_name"]
    )


def with_contig_at(
    df: DataFrame, position_col: str, contig_offsets: DataFrame, output_col: str
) -> DataFrame:
    """Add the contig at a concatenated-reference position (null if out of range), given `with_offsets` output."""
    contig_bins = contig_offsets.selectExpr(
        f"contig AS {output_col}",
        "base_offset AS _from",
        "base_offset + contig_len AS _to",
        f"explode(sequence(base_offset DIV {_PAGE_SIZE}, (base_offset + contig_len - 1) DIV {_PAGE_SIZE})) AS _page",
    )
    join_condition = expr(
        f"{position_col} DIV {_PAGE_SIZE} = _page AND {position_col} >= _from AND {position_col} < _to"
    )
    return df.join(contig_bins, join_condition, "left").drop("_from", "_to", "_page")


def check_boundaries(
    hits: DataFrame, contigs: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Map hits to global coordinates (concatenated contigs, then their reverse complement) and flag overruns.

    If a hit extends past its contig, `crosses` is 'contig' (it ends in `last_contig`) or 'strand' (it
    reaches the opposite strand). `n_ambiguous` counts the ambiguous bases it overlaps in its own contig.
    """
    contig_offsets = materialize(with_offsets(contigs))
    ambiguous_runs = ambiguity_runs(tiles).withColumn(
        "run_end", expr("run_start + run_len")
    )
    overlaps = overlap_join(
        hits,
        ("ref_start", "ref_end"),
        ambiguous_runs,
        ("run_start", "run_end"),
        ["contig"],
    )
    annotated_hits = (
        hits.join(contig_offsets, "contig")
        .join(
            overlaps.groupBy("hit_id").agg(F.sum("overlap").alias("n_ambiguous")),
            "hit_id",
            "left",
        )
        .withColumns(
            {
                "total": contigs.agg(F.sum("contig_len")).scalar(),
                "last": expr("base_offset + ref_end - 1"),
            }
        )
    )
    return with_contig_at(
        annotated_hits, "last", contig_offsets, "last_contig"
    ).selectExpr(
        "hit_id",
        "if(is_rev, 2 * total - base_offset - ref_end, base_offset + ref_start) AS axis_start",
        "if(is_rev, 2 * total - base_offset - ref_start, base_offset + ref_end) AS axis_end",
        "CASE WHEN last >= total THEN 'strand' WHEN last_contig != contig THEN 'contig' END AS crosses",
        "last_contig",
        "nvl(n_ambiguous, 0) AS n_ambiguous",
    )
