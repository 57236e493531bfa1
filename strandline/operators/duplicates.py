"""Mark PCR duplicates and compute duplicate rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from strandline.functions import cigar, sam
from strandline.functions.hits import five_prime
from strandline.operators.records import TEMPLATE_KEY, with_mate
from strandline.plans.workspace import materialize
from strandline.sources.tables import with_run_columns


def _template_signatures(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Return `first_id` and `signature` (library and unclipped 5' ends) per template with a mapped primary record."""
    clip_offset = when(col("is_rev"), cigar.right_clip("cigar")).otherwise(
        -cigar.left_clip("cigar")
    )
    unclipped_end = when(
        sam.is_mapped(),
        struct("rname", "is_rev", (five_prime() + clip_offset).alias("at")),
    )
    primary_ends = ", ".join(
        f"min(if(mate = {mate}, primary, NULL)).end" for mate in range(3)
    )
    templates = (
        with_mate(records)
        .withColumns(sam.placement())
        .withColumn(
            "primary",
            when(sam.is_primary(), struct("rec_id", unclipped_end.alias("end"))),
        )
        .groupBy(*TEMPLATE_KEY)
        .agg(
            F.min("rec_id").alias("first_id"),
            expr(f"sort_array(array_compact(array({primary_ends}))) AS ends"),
        )
        .where("size(ends) > 0")
    )
    signature = "struct(library_name, if(library_name IS NULL, run_id, NULL) AS own_library, ends) AS signature"
    return with_run_columns(templates, runs, "library_name").selectExpr(
        *TEMPLATE_KEY, "first_id", signature
    )


def mark_duplicates(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `is_duplicate`, `new_flag` and `group_size`.

    Templates in a library are duplicates if their mapped primary records have the same unclipped 5' ends.
    The one with the lowest `rec_id` is the original. Each signature is aggregated to one row before it
    is joined back, so large duplicate groups stay cheap to process.
    """
    signatures = materialize(_template_signatures(records, runs))
    groups = signatures.groupBy("signature").agg(
        F.min("first_id").alias("original"), count("*").alias("group_size")
    )
    marked_templates = signatures.join(groups, "signature").withColumn(
        "is_duplicate", expr("first_id != original")
    )
    return (
        records.join(
            marked_templates.select(*TEMPLATE_KEY, "is_duplicate", "group_size"),
            TEMPLATE_KEY,
            "left",
        )
        .fillna(False, "is_duplicate")
        .withColumn(
            "new_flag",
            col("flag").bitwiseAND(~sam.DUPLICATE)
            + sam.flag_if("is_duplicate", sam.DUPLICATE),
        )
    )


def duplicate_rates(marked_records: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the fraction of mapped templates that are duplicates in each library."""
    templates = (
        marked_records.where("group_size IS NOT NULL")
        .select(*TEMPLATE_KEY, "is_duplicate")
        .distinct()
    )
    return (
        with_run_columns(templates, runs, "library_name")
        .groupBy(
            "library_name", expr("if(library_name IS NULL, run_id, NULL) AS run_id")
        )
        .agg(
            count("*").alias("n_templates"),
            count_if("is_duplicate").alias("n_duplicates"),
        )
        .withColumn("duplicate_rate", expr("n_duplicates / n_templates"))
    )
