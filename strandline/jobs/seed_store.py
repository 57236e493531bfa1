"""A persistent seed table that supports adding contigs incrementally, without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit, struct, zeroifnull

from strandline.align.index import Index
from strandline.align.segments import load_completed_segments
from strandline.operators.seed_runs import max_base_count, tile_seeds_by_minimizer
from strandline.operators.seeds import SEED_LEN, tile_seeds
from strandline.plans.ordering import top_n_per_group
from strandline.plans.sieve import apply_bloom_filter
from strandline.plans.workspace import materialize, prevent_broadcast
from strandline.sources.versions import VersionedTable

_SCHEMA = "seed long, contig_id long, pos long, flipped boolean, flanks int, n_before long, n_after long, kind string"


class SeedStore:
    """An append-only, versioned seed table.

    Each version contains three kinds of rows: new contigs, their seed positions, and updated totals
    for the affected seeds. Earlier versions are immutable, so a merge writes only the delta and an
    interrupted merge leaves the store unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA)

    def _rows(self, kind: str) -> DataFrame:
        return self._table.read().where(col("kind") == kind)

    def positions(self) -> DataFrame:
        return self._rows("position").select(
            "seed", "contig_id", "pos", "flipped", "flanks"
        )

    def publish(
        self,
        contigs: DataFrame,
        tiles: DataFrame,
        placements: DataFrame | None,
        path: str,
    ) -> Index:
        """Create or update a mapping index at `path` for the contigs merged so far.

        Stored seeds are reused rather than recomputed. If an index already exists, only missing seeds are added.
        """
        spark = contigs.sparkSession
        merged_contigs = contigs.join(self._rows("contig"), "contig_id", "semi")
        if load_completed_segments(spark, path):
            return Index.load(spark, path, verify=False).with_contigs(
                merged_contigs, tiles, placements, self.positions()
            )
        return Index.of_reference(
            merged_contigs, tiles, placements, path, stored_seeds=self.positions()
        )

    def totals(self, version: int | None = None) -> DataFrame:
        """Return each seed's count before and after its latest update, and its first position (contig_id, pos).

        If `version` is given, return only the seeds updated in that version, with their values as of that version.
        """
        totals = self._rows("total")
        if version is None:
            totals = top_n_per_group(totals, ["seed"], [desc("version")])
        else:
            totals = totals.where(col("version") == version)
        return totals.select("seed", "n_before", "n_after", "contig_id", "pos")

    def merge(
        self, contigs: DataFrame, tiles: DataFrame, version: int | None = None
    ) -> None:
        """Append any contigs not yet in the store as `version`, which defaults to the next version."""
        next_version = max(self._table.versions(), default=-1) + 1
        new_contigs = materialize(
            contigs.select("contig_id", "contig").join(
                self._rows("contig"), "contig_id", "anti"
            )
        )
        if new_contigs.isEmpty():
            return
        if version is not None and version < next_version:
            raise ValueError(f"the store is already at version {next_version - 1}")
        tiles = tiles.join(new_contigs, "contig")
        positions = tile_seeds(tiles, contig=["contig_id"])
        n_bases = max_base_count(tiles)
        stored_totals = self._rows("total")
        candidates = (
            apply_bloom_filter(stored_totals, positions, ["seed"], n_bases)
            if next_version
            else stored_totals
        )
        first_pos = F.min(struct("contig_id", "pos"))
        prev_totals = candidates.groupBy("seed").agg(
            F.max("n_after").alias("stored"), first_pos.alias("stored_first")
        )
        updated_totals = (
            tile_seeds_by_minimizer(tiles, ["contig_id"], SEED_LEN, n_bases)
            .groupBy("seed", "lane")
            .agg(count("*").alias("added"), first_pos.alias("first"))
            .join(prevent_broadcast(prev_totals), "seed", "left")
            .withColumns(
                {
                    "n_before": zeroifnull("stored"),
                    "first": least("first", "stored_first"),
                }
            )
            .selectExpr("seed", "n_before", "n_before + added AS n_after", "first.*")
        )
        new_rows = new_contigs.selectExpr("contig_id", "'contig' AS kind")
        for kind, df in [("position", positions), ("total", updated_totals)]:
            new_rows = new_rows.unionByName(
                df.withColumn("kind", lit(kind)), allowMissingColumns=True
            )
        self._table.append(new_rows, next_version if version is None else version)
