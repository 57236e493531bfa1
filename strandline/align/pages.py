"""The reference as a bucketed table of overlapping pages, from which the mappers fetch their windows.

Each page overlaps the start of the next one, so a window of up to `PAGE_OVERLAP` bases is fully contained
in the page where it starts. Fetching it takes a single join and no concatenation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, conv, explode, expr, lit, translate

from strandline.functions.common import concat_ordered
from strandline.operators.reference import with_bases_from_tiles
from strandline.plans.intervals import Bounds
from strandline.plans.lookups import BucketLookup
from strandline.sources.fasta import TILE_SIZE

PAGE_SIZE = 4 * TILE_SIZE
PAGE_OVERLAP = 2 * TILE_SIZE
PAGE_KEY = ["contig_id", "page_start"]
MAX_BROADCAST_BASES = 16_000_000
MAX_ENCODED_BASES = 21


def encode_bases(bases_column: str) -> Column:
    """Encode up to `MAX_ENCODED_BASES` normalised bases as a long, with one nonzero octal digit per base."""
    return conv(translate(bases_column, "ACGTN", "12345"), 8, 10).cast("long")


def decode_bases(code_column: str) -> Column:
    return translate(conv(code_column, 10, 8), "12345", "ACGTN")


def build_pages(tiles: DataFrame, contig: Sequence[str], n_buckets: int) -> DataFrame:
    """Build bucketed (contig, page_start, page) rows. Pages are binary, so slicing needs no scan from the start."""
    page_start_expr = f"tile_start - tile_start % {PAGE_SIZE}"
    starts_expr = f"if(tile_start >= {PAGE_SIZE} AND tile_start % {PAGE_SIZE} < {PAGE_OVERLAP}, array({page_start_expr} - {PAGE_SIZE}, {page_start_expr}), array({page_start_expr}))"
    page_tiles = tiles.withColumn(
        "page_start", expr(f"explode(CAST({starts_expr} AS array<long>))")
    )
    page_tiles = page_tiles.repartition(n_buckets, *PAGE_KEY)
    return page_tiles.groupBy(*contig, "page_start").agg(
        concat_ordered("bases", "tile_start").cast("binary").alias("page")
    )


@dataclass(frozen=True)
class ReferencePages:
    """The stored pages of a reference of length `n_bases`, with lookups sized for `n_tasks` tasks.

    A small reference is broadcast. A large one uses a bucketed join, and only its hot pages are replicated.
    """

    rows: DataFrame
    n_buckets: int
    n_bases: int
    n_tasks: int = 1

    def with_page(self, requests: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add the `page` at each row's `contig_id` and `page_start`; null beyond the contig."""
        if self.n_bases <= MAX_BROADCAST_BASES:
            return requests.join(broadcast(self.rows), PAGE_KEY, "left")
        lookup = BucketLookup(
            self.rows, PAGE_KEY, self.n_buckets, self.n_tasks, "shuffle_hash"
        )
        return lookup.join(requests, PAGE_KEY, spread_by, "left")

    def with_bases(
        self,
        df: DataFrame,
        row_key: Sequence[str],
        bounds: Bounds,
        output_column: str = "ref",
        max_length: int | None = None,
    ) -> DataFrame:
        """Add the reference bases of each row's interval, clipped to the contig. `row_key` must be unique.

        Unless `max_length` is given and fits within the page overlap, intervals are assembled from all pages they span.
        """
        if max_length is None or max_length > PAGE_OVERLAP:
            return with_bases_from_tiles(
                df,
                self._as_tiles,
                PAGE_SIZE,
                row_key,
                bounds,
                output_column,
                ["contig_id"],
            )
        start = f"greatest({bounds[0]}, 0L)"
        end = bounds[1]
        requests = df.withColumn(
            "page_start", expr(f"{start} DIV {PAGE_SIZE} * {PAGE_SIZE}")
        )
        slice_expr = (
            f"string(substr(page, int({start} - page_start) + 1, int({end} - {start})))"
        )
        return self.with_page(requests, row_key).select(
            *df.columns, expr(f"nvl({slice_expr}, '')").alias(output_column)
        )

    def _as_tiles(self, requests: DataFrame) -> DataFrame:
        joined = self.with_page(
            requests.withColumn("page_start", col("tile_start")), ["_key"]
        )
        return joined.withColumn("bases", expr(f"substr(page, 1, {PAGE_SIZE})"))

    def texts(self, lengths: Sequence[int]) -> DataFrame:
        """Return (contig_id, page_start, pos, text) for every contig substring of the given lengths."""
        return (
            self.rows.withColumn("size", explode(lit(list(lengths)).cast("array<int>")))
            .where("size <= length(page)")
            .withColumn(
                "at",
                expr(
                    f"explode(sequence(0, least(length(page) - size, {PAGE_SIZE - 1})))"
                ),
            )
            .selectExpr(
                *PAGE_KEY,
                "page_start + at AS pos",
                "string(substr(page, at + 1, size)) AS text",
            )
        )

    def codes(self, lengths: Sequence[int]) -> DataFrame:
        """Return (contig_id, page_start, code): the substrings from `texts`, encoded as by `encode_bases`.

        Each position is parsed once for all lengths. Codes that run past the contig's end match no valid sequence.
        """
        digits_expr = f"binary(translate(string(page), 'ACGTN', '12345') || repeat('0', {MAX_ENCODED_BASES})) AS digits"
        full_code_expr = f"nvl(bigint(conv(string(substr(digits, at + 1, {MAX_ENCODED_BASES})), 8, 10)), 0) AS longest"
        return (
            self.rows.selectExpr(
                *PAGE_KEY, digits_expr, f"least(length(page), {PAGE_SIZE}) AS size"
            )
            .withColumn("at", expr("explode(sequence(0, size - 1))"))
            .selectExpr(*PAGE_KEY, full_code_expr)
            .withColumn(
                "spare_bits",
                explode(lit([3 * (MAX_ENCODED_BASES - length) for length in lengths])),
            )
            .selectExpr(*PAGE_KEY, "shiftright(longest, spare_bits) AS code")
        )
