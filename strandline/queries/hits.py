"""Queries on the saved candidate hits of a search stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strandline.jobs import learning
from strandline.operators import hits, inserts, multimapping, pairing, pruning, settling
from strandline.operators.reference import check_boundaries, with_alt_flag
from strandline.options import MappingOptions
from strandline.plans.workspace import materialize_lookup, new_temp_path
from strandline.sources.tables import table, tables


def _load_hits_with_alt_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_alt_flag(*tables(spark, data_dir, "candidate_hits", "alt_placements"))


def _load_platform_runs(spark: SparkSession, data_dir: str, platform: str) -> DataFrame:
    return table(spark, data_dir, "seq_runs").where(col("platform") == platform)


def _load_platform_hits(spark: SparkSession, data_dir: str, platform: str) -> DataFrame:
    return table(spark, data_dir, "candidate_hits").join(
        _load_platform_runs(spark, data_dir, platform), "run_id", "semi"
    )


def _learn_insert_model(candidates: DataFrame) -> DataFrame:
    return inserts.fit_insert_size_model(
        inserts.pair_distances(
            inserts.unique_hits(candidates), MappingOptions.max_insert
        )
    )


def check_hit_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hits that cross contig boundaries or lie in ambiguous regions of the concatenated two-strand reference."""
    return check_boundaries(
        *tables(spark, data_dir, "candidate_hits", "ref_contigs", "ref_tiles")
    )


def dedup_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify hits that duplicate another hit of the same read."""
    return pruning.deduplicate(table(spark, data_dir, "candidate_hits"))


def prune_shadowed_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify hits overlapped by much higher-scoring ones, and mark those retained as suboptimal hits."""
    return pruning.prune_shadowed(_load_hits_with_alt_flag(spark, data_dir))


def mark_primary_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each read's hits as primary or secondary, with and without ALT contigs."""
    return hits.mark_primary(_load_hits_with_alt_flag(spark, data_dir))


def mapping_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAPQ of each read's primary hit."""
    with_mapq = hits.mapping_quality(_load_hits_with_alt_flag(spark, data_dir))
    return with_mapq.select(*hits.READ_KEY, "hit_id", "sub_score", "n_close", "mapq")


def select_reported_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the hits to report for each read, flagged as primary, supplementary or secondary."""
    return hits.select_reported(_load_hits_with_alt_flag(spark, data_dir))


def alternative_hit_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an XA tag listing the near-best alternatives to each primary hit."""
    return hits.alternative_tags(_load_hits_with_alt_flag(spark, data_dir))


def legacy_hit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one hit for each legacy (very short) read and compute its MAPQ."""
    return hits.short_read_mapping_quality(
        _load_platform_hits(spark, data_dir, "legacy")
    )


def long_hit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aligned segments of each long read with their MAPQ."""
    return pruning.chimeric_pieces(_load_platform_hits(spark, data_dir, "long"))


def insert_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's insert-size statistics and proper-pair bounds for the four mate orientations."""
    return _learn_insert_model(table(spark, data_dir, "candidate_hits"))


def pair_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each fragment's best pair of mate hits using its run's declared insert size."""
    model = inserts.build_fixed_insert_size_model(
        table(spark, data_dir, "seq_runs"), col("insert_mean")
    )
    return pairing.pair_hits(
        _load_hits_with_alt_flag(spark, data_dir).where("NOT is_alt"), model
    )


def paired_mapping_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each read's final hit and MAPQ from single-end and paired-end evidence, using fitted insert sizes."""
    candidates = _load_hits_with_alt_flag(spark, data_dir)
    model = materialize_lookup(
        _learn_insert_model(candidates.where("NOT is_alt")).where("NOT failed")
    )
    return pairing.select_mate_hits(candidates, model)


def pair_legacy_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lowest-cost inward-facing pair of hits within 500 bases for each legacy read pair."""
    return pairing.pair_bounded_hits(
        _load_platform_hits(spark, data_dir, "legacy"),
        _load_platform_runs(spark, data_dir, "legacy"),
    )


def legacy_pair_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy read's final hit and MAPQ after pairing, which may reassign one or both mates."""
    return settling.settle_bounded_pairs(
        _load_platform_hits(spark, data_dir, "legacy"),
        _load_platform_runs(spark, data_dir, "legacy"),
    )


def long_pair_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirm or correct long-read pairs using fitted insert sizes, adjusting each read's MAPQ using its mate's."""
    return settling.settle_long_pairs(_load_platform_hits(spark, data_dir, "long"))


def mapping_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed and expected mismapping rates of control reads by MAPQ."""
    return hits.accuracy_by_quality(
        _load_hits_with_alt_flag(spark, data_dir), table(spark, data_dir, "seq_runs")
    )


def repeat_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reference regions that share multi-mapping reads into repeat families."""
    return multimapping.repeat_families(table(spark, data_dir, "candidate_hits"))


def share_multi_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the read count of each contig, allocating multi-mapping reads across their hits."""
    return multimapping.estimate_contig_abundance(
        *tables(spark, data_dir, "candidate_hits", "ref_contigs")
    )


def learn_hit_confidence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model and predict the probability that each hit is its read's true origin."""
    predictions = learning.learn_hit_confidence(
        _load_hits_with_alt_flag(spark, data_dir),
        output or new_temp_path(spark, "confidence"),
    )
    return predictions.select("hit_id", "split_name", "p_origin")
