"""Index storage: a base segment, plus one incremental segment for each set of contigs added later.

A segment is a directory of Parquet tables that is committed by writing its manifest. Segments are
immutable. Their bucketed tables share the bucket count, so Spark merges them bucket by bucket.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from strandline.align import pieces
from strandline.align.pages import PAGE_KEY, build_pages
from strandline.operators.reference import ambiguity_runs, normalised_tiles
from strandline.operators.seed_runs import (
    N_LANES,
    pack_tile_runs,
    unpack_tile_runs,
    with_minimizer_bucket,
)
from strandline.operators.seeds import expand_reverse_complements, exclude_seeds
from strandline.plans.lookups import Step
from strandline.plans.ordering import number_rows
from strandline.plans.workspace import (
    broadcast_if_small,
    run_concurrently,
    materialize_lookup,
    materialize_compact,
    materialize_table,
    planned_with,
)
from strandline.sources.buckets import (
    FORCE_BUCKETED_SCAN,
    BucketPartitioning,
    BucketLayout,
    read_bucketed,
    write_bucketed,
)
from strandline.sources.files import HadoopFolder

_MANIFEST = "manifest.json"
_LAYOUTS = {
    "ordinary": BucketLayout(["lane"], ["seed", "lane"], presort=True),
    "pages": BucketLayout(PAGE_KEY, PAGE_KEY),
    "piece_keys": BucketLayout(["key"], ["key"]),
}
# Ratio of the occurrence limit to the average seed count per hash cell. The most skewed lanes hold 6x the average.
_CELL_HEADROOM = 32


@dataclass(frozen=True)
class IndexSettings:
    """Settings shared by all segments of an index. Segments added to a previous build are ignored."""

    seed_len: int | None
    max_occurrences: int
    piece_keys: bool
    n_buckets: int
    scope: Sequence[str] = ()
    build: str = field(default_factory=lambda: uuid.uuid4().hex)

    def added_path(self, path: str, segment_number: int) -> str:
        return f"{path}/added/{self.build}/{segment_number}"


@dataclass
class Segment:
    path: str
    settings: IndexSettings
    n_bases: int
    n_frequent: int = 0
    """Number of seeds in this segment that exceed the occurrence limit."""
    n_retired: int = 0
    """Number of frequent seeds that earlier segments still store as ordinary seeds."""
    n_copies: int = 0
    schemas: dict[str, str] = field(default_factory=dict)

    def write(
        self,
        contigs: DataFrame,
        tiles: DataFrame,
        seeds: DataFrame | None = None,
        existing_seeds: tuple[DataFrame, DataFrame] | None = None,
    ) -> None:
        """Write the segment's tables and manifest, reusing precomputed `seeds` if provided.

        `existing_seeds` holds the ordinary and frequent seeds of the existing segments.
        """
        spark = contigs.sparkSession
        settings = self.settings
        folder = HadoopFolder(contigs.sparkSession, self.path)
        contig_key = [*settings.scope, "contig_id"]
        tiles = tiles.withColumn("contig_id", col("contig_id").cast("long"))

        def write_pages() -> None:
            self._store(
                "pages",
                build_pages(normalised_tiles(tiles), contig_key, settings.n_buckets),
            )
            if settings.piece_keys:
                pages = read_table(spark, [self], "pages")
                self._store(
                    "piece_keys",
                    pieces.build_page_keys(
                        pages, [pieces.STORED_PIECE_LEN], pieces.STORED_DIFFERENCES
                    ),
                )

        def write_seeds() -> None:
            k = settings.seed_len
            if seeds is None:
                runs = pack_tile_runs(tiles, contig_key, k)
                self._store_seeds(
                    runs,
                    partial(unpack_tile_runs, contig=contig_key, k=k),
                    existing_seeds,
                )
            else:
                self._store_seeds(
                    with_minimizer_bucket(seeds, k), lambda df: df, existing_seeds
                )

        tables = {
            "contigs": contigs,
            "tiles": normalised_tiles(tiles),
            "holes": ambiguity_runs(tiles, contig_key),
        }
        write_tasks = [
            partial(self._store, name, table) for name, table in tables.items()
        ]
        folder.write_text(_MANIFEST, "")
        run_concurrently(
            spark,
            *([write_seeds] if settings.seed_len else []),
            write_pages,
            *write_tasks,
        )
        manifest = {
            name: value for name, value in asdict(self).items() if name != "path"
        }
        folder.write_text(_MANIFEST, json.dumps(manifest))

    def _store(self, name: str, table: DataFrame) -> None:
        if name in _LAYOUTS:
            write_bucketed(
                table, f"{self.path}/{name}", _LAYOUTS[name], self.settings.n_buckets
            )
        else:
            table.write.parquet(
                f"{self.path}/{name}", "overwrite", list(self.settings.scope)
            )
        self.schemas[name] = table.schema.toNullable().toDDL()

    def _maybe_frequent(self, seeds: DataFrame) -> DataFrame:
        """Return all positions of seeds that exceed the occurrence limit, plus a few false positives.

        Each lane's seeds are hashed into cells and counted per cell, which produces far fewer groups.
        A cell's count is an upper bound on the count of any seed in it.
        """
        limit = self.settings.max_occurrences
        cell_key = [*self.settings.scope, "lane", "cell"]
        n_cells = (
            self.n_bases * _CELL_HEADROOM // (N_LANES * max(limit, _CELL_HEADROOM)) + 1
        )
        hashed_seeds = seeds.withColumn("cell", pmod(F.hash("seed"), lit(n_cells)))
        frequent_cells = materialize_lookup(
            hashed_seeds.groupBy(cell_key)
            .count()
            .where(col("count") > limit)
            .drop("count")
        )
        return materialize_compact(
            hashed_seeds.join(frequent_cells, cell_key, "semi").select(seeds.columns),
            "repeated-seeds",
        )

    def _store_seeds(
        self,
        runs: DataFrame,
        unpack: Step,
        existing_seeds: tuple[DataFrame, DataFrame] | None,
    ) -> None:
        """Write ordinary seeds, frequent seeds and the numbered copies of frequent seeds to separate tables.

        Seeds are shuffled once as packed `runs`, then unpacked in the stages that count or write them.
        A seed that becomes frequent in this segment is marked `retired`: its earlier positions are rewritten as copies.
        """
        k = self.settings.seed_len
        seed_key = [*self.settings.scope, "seed"]
        seeds = unpack(
            BucketPartitioning(["lane"], self.settings.n_buckets).materialize(
                runs, "seed-runs"
            )
        )
        candidates = (
            seeds if existing_seeds else self._maybe_frequent(seeds.drop("flanks"))
        )
        positions = candidates.drop("flanks", "lane")
        counts = candidates.groupBy("lane", *seed_key).count()
        totals = counts.selectExpr(
            *seed_key, "count AS occurrences", "0L AS numbered", "false AS retired"
        )
        if existing_seeds:
            incoming_keys = broadcast_if_small(seeds.select(seed_key), self.n_bases)
            existing_ordinary, frequent = (
                table.join(incoming_keys, seed_key, "semi") for table in existing_seeds
            )
            existing_ordinary = materialize_table(
                existing_ordinary.select(positions.columns), "touched-seeds"
            )
            positions = positions.union(existing_ordinary)
            partial_counts = totals.union(
                existing_ordinary.selectExpr(*seed_key, "1L", "0L", "true")
            )
            partial_counts = partial_counts.union(
                frequent.selectExpr(*seed_key, "occurrences", "occurrences", "false")
            )
            max_exprs = [F.max(name).alias(name) for name in ("numbered", "retired")]
            totals = partial_counts.groupBy(seed_key).agg(
                F.sum("occurrences").alias("occurrences"), *max_exprs
            )
        frequent = materialize_table(
            totals.where(col("occurrences") > self.settings.max_occurrences), "frequent"
        )
        count_exprs = (
            "count(*)",
            "count_if(retired)",
            "nvl(sum(occurrences - numbered), 0)",
        )
        self.n_frequent, self.n_retired, self.n_copies = frequent.selectExpr(
            *count_exprs
        ).first()
        excluded = broadcast_if_small(
            expand_reverse_complements(frequent, k, self.settings.scope),
            2 * self.n_frequent,
        )

        def write_ordinary() -> None:
            with planned_with(
                exclude_seeds(seeds, excluded, k), FORCE_BUCKETED_SCAN
            ) as ordinary:
                self._store("ordinary", ordinary)

        def write_copies() -> None:
            copies = positions.join(
                broadcast_if_small(frequent, self.n_frequent), seed_key
            )
            copies = number_rows(copies, seed_key, ["contig_id", "pos"], "copy_no")
            self._store(
                "copies",
                copies.selectExpr(*positions.columns, "numbered + copy_no AS copy_no"),
            )

        run_concurrently(
            seeds.sparkSession,
            write_ordinary,
            partial(self._store, "frequent", frequent.drop("numbered")),
            write_copies,
        )


def _load_completed_segment(spark: SparkSession, path: str) -> Segment | None:
    folder = HadoopFolder(spark, path)
    if not (text := folder.has(_MANIFEST) and folder.read_text(_MANIFEST)):
        return None
    manifest = json.loads(text)
    return Segment(folder.path, IndexSettings(**manifest.pop("settings")), **manifest)


def load_completed_segments(spark: SparkSession, path: str) -> list[Segment]:
    """Return the base and incremental segments in order, or an empty list if the base is missing or incomplete."""
    segments, next_path = [], path
    while segment := _load_completed_segment(spark, next_path):
        segments.append(segment)
        next_path = segment.settings.added_path(path, len(segments))
    return segments


def read_table(
    spark: SparkSession, segments: Sequence[Segment], name: str
) -> DataFrame:
    """Read the named table from all segments as a single DataFrame."""
    base = segments[0]
    paths = [f"{segment.path}/{name}" for segment in segments]
    if name in _LAYOUTS:
        return read_bucketed(
            spark, paths, base.schemas[name], _LAYOUTS[name], base.settings.n_buckets
        )
    return spark.read.schema(base.schemas[name]).parquet(*paths)
