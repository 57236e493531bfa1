"""Join keys for mapping very short reads, built from pairs of pieces using the pigeonhole principle.

The head of a read may contain up to d differences. If the reference it aligns to is split into d + 2 pieces,
at least two of them match exactly. Joining on all such pairs of pieces misses no alignment, and a pair is
long enough to keep random hits rare on a large reference.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, xxhash64

from strandline.align.pages import PAGE_SIZE
from strandline.functions.bases import orient_sequence
from strandline.options import BoundedOptions

# An index stores the keys needed for full-length read heads under the default options.
STORED_DIFFERENCES = BoundedOptions.head_differences
STORED_PIECE_LEN = BoundedOptions.head_len // (STORED_DIFFERENCES + 2)


def probe_layouts(
    max_differences: int, gaps: bool
) -> list[tuple[int, int, int, int, str]]:
    """Return the probes (piece, shift, later piece, its shift, its last base) covering all allowed edits to a read head.

    A shift is the offset of a piece along the read caused by an indel. An insertion moves the last piece
    one base past the head, where differences are not limited, so every possible base is tried there.
    """
    pieces = range(max_differences + 2)
    layouts = set()
    for gap in range(-max_differences, max_differences + 1) if gaps else [0]:
        gapped_piece_counts = [0] if gap == 0 else range(1, max(-gap, 1) + 1)
        for gapped_pieces in (
            range(first, first + count)
            for first in pieces
            for count in gapped_piece_counts
        ):
            for mismatched_pieces in combinations(pieces, max_differences - abs(gap)):
                a, b = [
                    piece
                    for piece in pieces
                    if piece not in gapped_pieces and piece not in mismatched_pieces
                ][:2]
                a_shift, b_shift = (
                    gap if piece > gapped_pieces.start else 0 for piece in (a, b)
                )
                last_bases = "ACGTN" if b == pieces[-1] and b_shift > 0 else [""]
                layouts.update((a, a_shift, b, b_shift, base) for base in last_bases)
    return sorted(layouts)


def build_read_keys(
    reads: DataFrame, keep: Sequence[str], layouts: list[tuple]
) -> DataFrame:
    """Return (`keep` columns, is_rev, key, to_origin) for reads with `bases` and a `piece` length.

    Adding `to_origin` to a key's position gives the read's 5' boundary.
    """
    layouts_expr = ", ".join(f"struct{layout}" for layout in layouts)
    piece_pair_expr = """substr(bases, a * piece + a_shift + 1, piece)
             || substr(bases, b * piece + b_shift + 1, piece - length(last))"""
    return (
        reads.selectExpr(
            *keep,
            "bases",
            "piece",
            f"inline(array({layouts_expr})) AS (a, a_shift, b, b_shift, last)",
        )
        .withColumn("text", expr(piece_pair_expr))
        .where("NOT contains(text, 'N')")
        .withColumn("text", expr("text || last"))
        .withColumn("is_rev", expr("explode(array(false, true))"))
        .select(
            *keep,
            "is_rev",
            xxhash64(
                orient_sequence("text", col("is_rev")).cast("binary"), expr("b - a")
            ).alias("key"),
            expr("if(is_rev, b + 1, -a) * piece AS to_origin"),
        )
    )


def build_page_keys(
    pages: DataFrame, piece_lengths: Sequence[int], max_differences: int
) -> DataFrame:
    """Return (key, contig columns, pos) for the pairs of pieces at every position and spacing.

    Like a probe's last base, a key's outermost bases may be ambiguous or lie just outside the contig.
    """
    contig_key = pages.drop("page_start", "page").columns
    return (
        pages.withColumn("page", expr("binary('N') || page || binary('N')"))
        .withColumn("piece", explode(lit(list(piece_lengths)).cast("array<int>")))
        .withColumn("apart", explode(lit(list(range(1, max_differences + 2)))))
        .withColumn(
            "at",
            expr(
                f"explode(sequence(int(page_start > 0), least(length(page) - 2, {PAGE_SIZE})))"
            ),
        )
        .withColumn(
            "text",
            expr(
                "substr(page, at + 1, piece) || substr(page, at + apart * piece + 1, piece)"
            ),
        )
        .where("substr(page, at + 2, 1) != binary('N')")
        .selectExpr(
            "xxhash64(text, apart) AS key", *contig_key, "page_start + at - 1 AS pos"
        )
    )
