"""Queries on SAM text and on tables of SAM records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, regexp_extract, sort_array

from strandline.functions import sam
from strandline.jobs import learning
from strandline.jobs import alignments as jobs
from strandline.operators import (
    alt,
    batch_models,
    discordant,
    inserts,
    realign,
    records,
    repairs,
    validation,
    variants,
)
from strandline.plans.workspace import new_temp_path
from strandline.sources.tables import table, tables
from strandline.sources.text import round_trip_through_files


def _load_alignments_and_reference(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return tables(spark, data_dir, "alignments", "ref_contigs", "ref_tiles")


def _load_alignments_and_placements(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return tables(spark, data_dir, "alignments", "alt_placements")


def sam_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse SAM files into typed records, separating out headers and malformed lines."""
    lines = round_trip_through_files(
        table(spark, data_dir, "sam_lines"), jobs.SHARD_KEY
    )
    parsed = jobs.ingest(lines, output or new_temp_path(spark, "sam"))
    nm = regexp_extract(sam.tag("NM"), r"^[0-9]{1,9}\z", 0).try_cast("int")
    tag_text = array_join(sort_array("tags"), "\t")
    return parsed.select(
        *jobs.SHARD_KEY,
        "line_no",
        "status",
        *sam.FIELDS,
        tag_text.alias("tag_text"),
        nm.alias("nm")
    )


def merge_sam_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each job's SAM shards into one file with a single header."""
    merged = jobs.merge_archived_shards(
        table(spark, data_dir, "sam_lines"), output or new_temp_path(spark, "sam")
    )
    return merged.select("job_id", "out_line_no", "shard_no", "line")


def sam_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each shard's header and records against the reference sequence dictionary."""
    lines, contigs = tables(spark, data_dir, "sam_lines", "ref_contigs")
    return validation.check_headers(lines, jobs.SHARD_KEY, contigs)


def sam_header_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each run's SAM header, or report why its read group is invalid."""
    inputs = tables(spark, data_dir, "seq_runs", "ref_contigs", "alt_placements")
    return jobs.build_headers(*inputs, output or new_temp_path(spark, "headers"))


def sam_sorted_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each run's records as coordinate-sorted SAM text."""
    inputs = tables(spark, data_dir, "alignments", "ref_contigs")
    sorted_records = jobs.export_sorted(*inputs, output or new_temp_path(spark, "sam"))
    return sorted_records.select(
        "rec_id", "run_id", "sort_no", sam.line().alias("line")
    )


def sam_name_sorted_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each run's records as name-sorted SAM text, so that mates and split alignments are adjacent."""
    inputs = tables(spark, data_dir, "alignments", "ref_contigs")
    sorted_records = jobs.export_sorted(
        *inputs, output or new_temp_path(spark, "sam"), by_name=True
    )
    return sorted_records.select("rec_id", "run_id", "sort_no")


def bam_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each run's records as a BAM file and read the files back."""
    output = output or new_temp_path(spark, "bam")
    jobs.export_bam(*tables(spark, data_dir, "alignments", "ref_contigs"), output)
    loaded = jobs.read_exported_bam(spark, output)
    with_selected_tags = loaded.withColumn(
        "tags", expr("filter(tags, tag -> left(tag, 4) IN ('NM:i', 'pa:f', 'XA:Z'))")
    )
    return with_selected_tags.withColumns(
        {"nm": sam.int_tag("NM"), "pa": sam.float_tag("pa"), "xa": sam.tag("XA")}
    ).drop("tags")


def sam_to_fastq(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover the original reads and write them as first mates, second mates and unpaired reads."""
    reads = jobs.export_reads(
        table(spark, data_dir, "alignments"), output or new_temp_path(spark, "fastq")
    )
    return reads.select(*records.READ_KEY, "bucket", "seq", "qual", "read_group")


def expand_alternative_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Expand the alternative hits in XA tags into secondary records."""
    expanded = jobs.expand_alternatives(
        table(spark, data_dir, "alignments"), output or new_temp_path(spark, "sam")
    )
    return expanded.select("rec_id", "hit_no", *sam.FIELDS, "nm")


def validate_alignments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each record against the SAM format and the reference, and return the violations."""
    inputs = tables(spark, data_dir, "alignments", "ref_contigs")
    return jobs.validate(*inputs, output or new_temp_path(spark, "validated")).select(
        "rec_id", "problem"
    )


def mapping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise mapping rates, split reads, clipping, gaps and edit rate per run."""
    return validation.summarise_alignments(
        *_load_alignments_and_placements(spark, data_dir)
    )


def mark_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag PCR duplicates within each library."""
    inputs = tables(spark, data_dir, "alignments", "seq_runs")
    marked = jobs.mark_duplicates(*inputs, output or new_temp_path(spark, "marked"))
    return marked.select("rec_id", "is_duplicate", "new_flag", "group_size")


def repair_mate_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the paired records that have incorrect mate fields, with the corrected values."""
    return jobs.repair_mate_fields(
        table(spark, data_dir, "alignments"), output or new_temp_path(spark, "repaired")
    )


def split_read_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SA tags that link the segments of split reads."""
    return repairs.split_read_tags(table(spark, data_dir, "alignments"))


def normalise_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip records at the end of their contig and hard-clip supplementary alignments."""
    return repairs.normalise_clipping(
        *tables(spark, data_dir, "alignments", "ref_contigs", "alt_placements")
    )


def classify_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pair as proper or discordant using its run's insert-size distribution."""
    return inserts.classify_pairs(table(spark, data_dir, "alignments"))


def insert_size_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, mean, dispersion, skewness and kurtosis of each run's outer insert sizes."""
    return inserts.outer_size_moments(table(spark, data_dir, "alignments"))


def approx_insert_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate insert-size quantiles per run from the stored template lengths."""
    return inserts.approximate_quantiles(table(spark, data_dir, "alignments"))


def recompute_md_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each record's MD tag and compare its NM tag with the actual edit distance."""
    return realign.md_tags(*_load_alignments_and_reference(spark, data_dir))


def local_realign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best local alignment of each clipped or gapped record near its current position."""
    return realign.realign_locally(*_load_alignments_and_reference(spark, data_dir))


def global_realign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best end-to-end CIGAR for gapped records, with indels left-aligned."""
    return realign.realign_globally(*_load_alignments_and_reference(spark, data_dir))


def extend_clipped_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score gain from extending into each soft clip, and decide whether to extend to the read end."""
    return realign.extend_clips(*_load_alignments_and_reference(spark, data_dir))


def rescue_mates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for each unmapped read in the window predicted by its mapped mate and the insert size."""
    return realign.rescue_unmapped_mates(
        *tables(spark, data_dir, "alignments", "seq_runs", "ref_contigs", "ref_tiles")
    )


def tandem_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the best shifted alignment of each short read (e.g. in a microsatellite) and adjust its MAPQ."""
    alignments, contigs, tiles = _load_alignments_and_reference(spark, data_dir)
    runs = table(spark, data_dir, "seq_runs").where("platform = 'short'")
    return realign.tandem_scores(
        alignments.join(runs, "run_id", "semi"), contigs, tiles
    )


def anomalous_pair_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's maximum plausible insert size and the prior probability of an anomalous pair."""
    return discordant.anomaly_priors(
        *tables(spark, data_dir, "alignments", "ref_contigs")
    )


def evaluate_discordant_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Realign discordant reads near their mates and test whether the result is more likely than a true anomaly."""
    evaluated = jobs.evaluate_discordant_pairs(
        *_load_alignments_and_reference(spark, data_dir),
        output or new_temp_path(spark, "discordant")
    )
    return evaluated.drop(*records.TEMPLATE_KEY)


def carry_insert_models(
    spark: SparkSession,
    data_dir: str,
    batch_sizes: Sequence[int] = (batch_models.BATCH_PAIRS, 28),
) -> DataFrame:
    """Fit an insert-size model per run and batch, forward-filling batches with too few confident pairs."""
    return batch_models.forward_fill_models(
        *tables(spark, data_dir, "alignments", "ref_contigs"), batch_sizes
    )


def recheck_mapped_mates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Realign both mates of longer pairs near each other to correct their hits and suboptimal scores."""
    rechecked = jobs.recheck_mates(
        *_load_alignments_and_reference(spark, data_dir),
        output or new_temp_path(spark, "rechecked")
    )
    return rechecked.drop("run_id")


def pile_up_variants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each sample's substitutions and indels with read support and depth, and write them as text."""
    alignments, runs, contigs, tiles = tables(
        spark, data_dir, "alignments", "seq_runs", "ref_contigs", "ref_tiles"
    )
    pileup = variants.pile_up(alignments, runs, contigs, tiles)
    return jobs.write_variants(
        pileup, contigs, output or new_temp_path(spark, "variants")
    )


def lift_alt_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift over hits on ALT contigs to primary-assembly coordinates."""
    return alt.lift_alt_hits(*_load_alignments_and_placements(spark, data_dir))


def alt_adjust_primary_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the MAPQ of primary-assembly records based on the same read's ALT record."""
    return alt.adjust_primary_quality(*_load_alignments_and_placements(spark, data_dir))


def alt_postprocess(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute MAPQ by locus for records with ALT hits, and add supplementary records on the ALT contigs."""
    postprocessed = jobs.postprocess_alt(
        *_load_alignments_and_placements(spark, data_dir),
        output or new_temp_path(spark, "sam")
    )
    return postprocessed.selectExpr(
        "rec_id", "hit_no", "flag", "rname", "pos", "cigar", "mapq AS new_mapq"
    )


def learn_base_error_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate empirical base error rates by run, reported quality and cycle."""
    model = learning.learn_base_error_rates(
        *_load_alignments_and_reference(spark, data_dir),
        output or new_temp_path(spark, "errors")
    )
    return model.drop("train_errors")
