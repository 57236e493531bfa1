"""Validation and summary statistics for SAM records and headers, for use before publishing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    regexp_extract,
    split,
    struct,
    try_divide,
    when,
)

from strandline.functions import cigar, sam
from strandline.operators.records import (
    MIN_CONFIDENT_MAPQ,
    TEMPLATE_KEY,
    primary_records,
    with_contig,
    with_mate,
)
from strandline.operators.reference import with_alt_flag
from strandline.sources.sam import header_field
from strandline.sources.text import strip_carriage_return


def summarise_alignments(records: DataFrame, placements: DataFrame) -> DataFrame:
    """Summarise mapping rates, split reads, clipping, gaps and edit rate per run."""
    record_counts = records.groupBy("run_id").agg(
        count("*").alias("n_records"),
        count_if(sam.has_flag(sam.SECONDARY)).alias("n_secondary"),
        count_if(sam.has_flag(sam.SUPPLEMENTARY)).alias("n_supplementary"),
    )
    mapped = col("mapped")
    nm = when(mapped, sam.int_tag("NM", "long"))
    counts = {
        "n_reads": count("*"),
        "n_mapped": count_if(mapped),
        "n_confident": count_if(mapped & (col("mapq") >= MIN_CONFIDENT_MAPQ)),
        "n_on_alt": count_if(mapped & col("is_alt")),
    }
    for name, ops in {
        "aligned": "M",
        "inserted": "I",
        "deleted": "D",
        "clipped": "SH",
    }.items():
        counts[f"{name}_bases"] = F.sum(when(mapped, cigar.total("cigar", ops)))
    counts["n_gaps"] = F.sum(when(mapped, cigar.count_gaps("cigar")))
    edit_rate = try_divide(
        F.sum("nm"), F.sum(when(col("nm").isNotNull(), cigar.total("cigar", "MID")))
    )
    primary_stats = (
        with_alt_flag(primary_records(records), placements, "rname")
        .withColumn("mapped", sam.is_mapped())
        .withColumn("nm", nm)
        .groupBy("run_id")
        .agg(
            *[value.alias(name) for name, value in counts.items()],
            edit_rate.alias("edit_rate"),
        )
    )
    return record_counts.join(primary_stats, "run_id", "left").fillna(0, list(counts))


def with_validation_errors(records: DataFrame, contigs: DataFrame) -> DataFrame:
    """Add a `problems` column listing the format rules that each record violates."""
    first_primary_ids = [
        F.min(when(col("mate") == mate, col("rec_id"))) for mate in range(3)
    ]
    templates = (
        with_mate(records)
        .where(sam.is_primary())
        .groupBy(*TEMPLATE_KEY)
        .agg(array(*first_primary_ids).alias("leads"))
    )
    mapped = col("mapped")
    rules = {
        "bad_placement": ~sam.has_flag(sam.UNMAPPED) & ~mapped,
        "unknown_contig": expr("rname != '*' AND contig_len IS NULL"),
        "past_end": mapped & (col("pos") - 1 > col("contig_len") - cigar.span("cigar")),
        "seq_length": mapped & (col("seq") != "*") & ~sam.seq_length_matches_cigar(),
        "qual_length": expr("qual != '*' AND length(qual) != length(seq)"),
        "extra_primary": sam.is_primary() & expr("leads[mate] != rec_id"),
        "no_primary": expr("leads[mate] IS NULL"),
        "missing_mate": expr(
            "mate > 0 AND leads[mate] = rec_id AND get(leads, 3 - mate) IS NULL"
        ),
    }
    errors = array_compact(
        array(*[when(is_violated, name) for name, is_violated in rules.items()])
    )
    return (
        with_contig(with_mate(records), contigs, "contig_len")
        .join(templates, TEMPLATE_KEY, "left")
        .withColumn("mapped", sam.is_mapped())
        .select(*records.columns, errors.alias("problems"))
    )


def check_headers(
    lines: DataFrame, shard_key: list[str], contigs: DataFrame
) -> DataFrame:
    """Return the declared and reference lengths, record count and `status` of each contig a shard declares or uses."""
    parsed = lines.withColumn("fields", split(strip_carriage_return("line"), "\t"))
    is_sq_header = expr("fields[0] = '@SQ'")
    record_contig = expr(
        "if(NOT startswith(line, '@') AND size(fields) >= 11, nullif(get(fields, 2), '*'), NULL)"
    )
    length = regexp_extract(header_field("LN"), r"^[0-9]{1,18}\z", 0).try_cast("long")
    contig_refs = parsed.select(
        *shard_key,
        when(is_sq_header, header_field("SN")).otherwise(record_contig).alias("contig"),
        when(is_sq_header, struct("line_no", length.alias("length"))).alias(
            "declaration"
        ),
    )
    status = """CASE WHEN declaration IS NULL THEN 'undeclared' WHEN contig_len IS NULL THEN 'unknown'
                     WHEN declaration.length <=> contig_len THEN 'ok' ELSE 'length_differs' END AS status"""
    return (
        contig_refs.where("contig IS NOT NULL")
        .groupBy(*shard_key, "contig")
        .agg(
            F.min("declaration").alias("declaration"),
            expr("count_if(declaration IS NULL) AS n_records"),
        )
        .join(contigs, "contig", "left")
        .selectExpr(
            *shard_key,
            "contig",
            "declaration.length AS declared_len",
            "contig_len AS reference_len",
            "n_records",
            status,
        )
    )
