"""A reference index stored as Parquet tables. No table has to fit on a single machine."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, zeroifnull

from strandline.align.pages import PAGE_SIZE, ReferencePages
from strandline.align.segments import (
    Segment,
    IndexSettings,
    load_completed_segments,
    read_table,
)
from strandline.functions.bases import count_ambiguous
from strandline.operators.reference import with_alt_flag
from strandline.operators.seeds import (
    MAX_OCCURRENCES,
    SEED_LEN,
    StoredSeeds,
    expand_reverse_complements,
    exclude_seeds,
)
from strandline.options import MAX_SEED_LEN, MIN_SEED_LEN
from strandline.plans.workspace import broadcast_if_small, materialize, parallelism

# Writing a bucket sorts its seeds twice, using about 400 MB of memory.
BASES_PER_BUCKET = 2_000_000
READ_BASES_PER_TASK = 32_000_000


class ReadWorkload(NamedTuple):
    """Size statistics of the reads being mapped. They affect query plans only, never the results."""

    n_bases: int = 0
    longest: int = 0
    has_mates: bool = False

    @property
    def n_tasks(self) -> int:
        return math.ceil(self.n_bases / READ_BASES_PER_TASK)


def _total_length(contigs: DataFrame) -> int:
    return contigs.agg(zeroifnull(F.sum("contig_len"))).first()[0]


def _with_contig_ids(tiles: DataFrame, contigs: DataFrame) -> DataFrame:
    return tiles.join(contigs, "contig").select("contig_id", "tile_start", "bases")


@dataclass(frozen=True)
class Index:
    segments: Sequence[Segment]
    scope: Sequence[str]
    """Key columns that identify a reference in a multi-reference store, such as the assembly."""
    contigs: DataFrame
    """(contig_id, contig, anno, contig_len, is_alt)."""
    tiles: DataFrame
    """(contig_id, tile_start, bases), normalised."""
    holes: DataFrame
    """(contig_id, run_start, run_len, letter): runs of ambiguous bases with their original letters."""
    pages: DataFrame
    """(contig_id, page_start, page): a bucketed copy of the bases as overlapping pages."""
    ordinary: DataFrame | None = None
    """(seed, contig_id, pos, flipped, flanks, lane), bucketed by lane. Not needed by the end-to-end mapper."""
    frequent: DataFrame | None = None
    """(seed, occurrences) for seeds that are too frequent to look up every occurrence."""
    copies: DataFrame | None = None
    """(seed, contig_id, pos, flipped, copy_no): the occurrences of the frequent seeds."""
    piece_keys: DataFrame | None = None
    """(key, contig_id, pos) for the end-to-end mapper, bucketed by key. If absent, the mapper computes them."""
    demand: ReadWorkload = ReadWorkload()

    @classmethod
    def build(
        cls,
        contigs: DataFrame,
        tiles: DataFrame,
        path: str,
        seed_len: int | None = SEED_LEN,
        scope: Sequence[str] = (),
        max_occurrences: int = MAX_OCCURRENCES,
        stored_seeds: DataFrame | None = None,
        piece_keys: bool = False,
    ) -> "Index":
        """Index tiles keyed by `contig_id`, overwriting any index at `path`. It can only be loaded once complete.

        `stored_seeds` optionally provides precomputed seeds for the tiles.
        """
        if seed_len is not None and not MIN_SEED_LEN <= seed_len <= MAX_SEED_LEN:
            raise ValueError(f"seed_len must be {MIN_SEED_LEN} to {MAX_SEED_LEN}")
        spark = contigs.sparkSession
        n_bases = _total_length(contigs)
        n_buckets = max(parallelism(spark), n_bases // BASES_PER_BUCKET)
        settings = IndexSettings(
            seed_len, max_occurrences, piece_keys, n_buckets, list(scope)
        )
        Segment(path, settings, n_bases).write(contigs, tiles, stored_seeds)
        return cls.load(spark, path, verify=False)

    @classmethod
    def of_reference(
        cls,
        contigs: DataFrame,
        tiles: DataFrame,
        placements: DataFrame | None,
        path: str,
        seed_len: int | None = SEED_LEN,
        **build_options,
    ) -> "Index":
        """Like `build`, for a sequence dictionary and tiles keyed by contig name. Without placements no contig is ALT."""
        return cls.build(
            with_alt_flag(contigs, placements),
            _with_contig_ids(tiles, contigs),
            path,
            seed_len,
            **build_options,
        )

    def with_contigs(
        self,
        contigs: DataFrame,
        tiles: DataFrame,
        placements: DataFrame | None = None,
        stored_seeds: DataFrame | None = None,
    ) -> "Index":
        """Append the contigs whose ids are not yet indexed as a new segment, and return the reloaded index.

        Nothing is rewritten, so concurrent readers are unaffected and an interrupted append leaves the index unchanged.
        """
        spark = contigs.sparkSession
        base_segment = self.segments[0]
        if base_segment.settings.scope:
            raise ValueError("a store of several references takes no additions")
        existing = Index.load(spark, base_segment.path, verify=False)
        new_contigs = with_alt_flag(
            contigs.join(existing.contigs, "contig_id", "anti"), placements
        )
        new_contigs = materialize(new_contigs.select(existing.contigs.columns))
        if new_contigs.isEmpty():
            return existing
        seeds = (
            None
            if stored_seeds is None
            else stored_seeds.join(new_contigs, "contig_id", "semi")
        )
        segment = Segment(
            base_segment.settings.added_path(base_segment.path, len(existing.segments)),
            base_segment.settings,
            _total_length(new_contigs),
        )
        segment.write(
            new_contigs,
            _with_contig_ids(tiles, new_contigs),
            seeds,
            (existing.ordinary, existing.frequent),
        )
        return Index.load(spark, base_segment.path, verify=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str, verify: bool = True) -> "Index":
        """Load a stored index. Raise if it is missing, incomplete or, when `verify` is set, inconsistent."""
        if not (segments := load_completed_segments(spark, path)):
            raise FileNotFoundError(f"no finished index at {path}")
        settings = segments[0].settings
        tables = {
            name: read_table(spark, segments, name) for name in segments[0].schemas
        }
        if k := settings.seed_len:
            frequent = tables["frequent"]
            if n_retired := sum(segment.n_retired for segment in segments):
                retired_seeds = broadcast_if_small(
                    expand_reverse_complements(frequent.where("retired"), k),
                    2 * n_retired,
                )
                tables["ordinary"] = exclude_seeds(tables["ordinary"], retired_seeds, k)
            if len(segments) > 1:
                frequent = frequent.groupBy("seed").agg(
                    F.max("occurrences").alias("occurrences")
                )
            tables["frequent"] = frequent.drop("retired")
        index = cls(segments, settings.scope, **tables)
        return index.verify() if verify else index

    @property
    def seed_len(self) -> int | None:
        return self.segments[0].settings.seed_len

    @property
    def n_buckets(self) -> int:
        return self.segments[0].settings.n_buckets

    @cached_property
    def n_contigs(self) -> int:
        return self.contigs.count()

    @property
    def n_frequent(self) -> int:
        """An upper bound on the number of frequent seeds: a seed is counted once per segment that contains it."""
        return sum(segment.n_frequent for segment in self.segments)

    @property
    def n_repetitive(self) -> int:
        return sum(segment.n_copies for segment in self.segments)

    @property
    def repetitive(self) -> DataFrame:
        """The positions of the frequent seeds, each with its seed's `occurrences` count."""
        return self.copies.join(self.frequent, [*self.scope, "seed"])

    @property
    def seeds(self) -> DataFrame:
        """(seed, contig_id, pos, flipped) for every position, regardless of seed frequency."""
        columns = [*self.scope, "seed", "contig_id", "pos", "flipped"]
        return self.ordinary.select(columns).union(self.copies.select(columns))

    @property
    def reference(self) -> ReferencePages:
        n_bases = sum(segment.n_bases for segment in self.segments)
        return ReferencePages(self.pages, self.n_buckets, n_bases, self.demand.n_tasks)

    def by_name(self) -> tuple[DataFrame, StoredSeeds | None]:
        """Return the tiles and seeds keyed by contig name instead of id, as the exact-match operators expect."""

        def with_contig_names(table: DataFrame) -> DataFrame:
            return table.join(
                self.contigs.select("contig_id", "contig"), "contig_id"
            ).drop("contig_id")

        if not self.seed_len:
            return with_contig_names(self.tiles), None
        return with_contig_names(self.tiles), StoredSeeds(
            self.seed_len,
            with_contig_names(self.ordinary),
            with_contig_names(self.copies),
            self.frequent,
        )

    def for_reads(self, reads: DataFrame) -> "Index":
        """Return a copy of the index with its joins sized for these prepared reads."""
        stats_exprs = (
            "nvl(sum(read_len), 0)",
            "nvl(max(read_len), 0)",
            "nvl(max(mate), 0) > 0",
        )
        return replace(
            self, demand=ReadWorkload(*reads.selectExpr(*stats_exprs).first())
        )

    def only(self, **scope) -> "Index":
        """Filter a multi-reference store to one reference, as in `index.only(assembly_id=3)`."""
        if set(scope) != set(self.scope):
            raise ValueError(f"name a value for each of {list(self.scope)}")
        tables = {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, DataFrame)
        }
        for column, value in scope.items():
            tables = {
                name: table.where(col(column) == value).drop(column)
                for name, table in tables.items()
            }
        return replace(self, **tables, scope=())

    def verify(self) -> "Index":
        """Raise if a contig's length, ambiguous bases or seeds are inconsistent across the index tables."""
        contig_key = [*self.scope, "contig_id"]
        table_metrics = [
            self.tiles.select(
                *contig_key,
                length("bases").alias("stored"),
                count_ambiguous("bases").alias("ambiguous"),
            ),
            self.holes.selectExpr(*contig_key, "run_len AS in_holes"),
            self.pages.selectExpr(
                *contig_key, f"least(length(page), {PAGE_SIZE}) AS paged"
            ),
        ]
        mismatch_expr = """nvl(sum(declared), -1) != nvl(sum(stored), 0) OR nvl(sum(paged), 0) != nvl(sum(stored), 0)
                     OR nvl(sum(ambiguous), 0) != nvl(sum(in_holes), 0)"""
        if self.seed_len:
            table_metrics.append(
                self.seeds.selectExpr(*contig_key, f"pos + {self.seed_len} AS seed_end")
            )
            mismatch_expr += " OR max(seed_end) > sum(declared)"
        all_metrics = self.contigs.selectExpr(*contig_key, "contig_len AS declared")
        for metrics in table_metrics:
            all_metrics = all_metrics.unionByName(metrics, allowMissingColumns=True)
        invalid_contigs = (
            all_metrics.groupBy(*contig_key)
            .agg(expr(mismatch_expr).alias("differs"))
            .where("differs")
            .select(*contig_key)
        )
        if example := invalid_contigs.head():
            raise ValueError(
                f"the tables of the index disagree about {example.asDict()}"
            )
        return self
