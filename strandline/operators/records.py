"""Views of a table of SAM records: mapped records, primary records, pairs, reads and alternative hits.

Templates are keyed by (run_id, qname) and reads by (run_id, qname, mate). Primary records are
deduplicated by keeping the lowest `rec_id` per read, so records rewritten by retries count once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from strandline.functions import sam
from strandline.functions.bases import normalise, orient_sequence
from strandline.functions.hits import five_prime
from strandline.functions.quality import orient_qual, usable_qual
from strandline.plans.ordering import top_n_per_group

TEMPLATE_KEY = ["run_id", "qname"]
READ_KEY = [*TEMPLATE_KEY, "mate"]
MIN_CONFIDENT_MAPQ = 20
# The flag bits that describe the read and its mate rather than one alignment.
READ_FLAG_MASK = (
    sam.PAIRED
    | sam.MATE_UNMAPPED
    | sam.MATE_REVERSE
    | sam.FIRST_MATE
    | sam.SECOND_MATE
    | sam.QC_FAIL
    | sam.DUPLICATE
)


def with_mate(records: DataFrame) -> DataFrame:
    return records.withColumn("mate", sam.mate_number())


def mapped_records(records: DataFrame) -> DataFrame:
    """Return the mapped records, with `mate`, `contig`, `is_rev`, `ref_start` and `ref_end`."""
    return with_mate(records).where(sam.is_mapped()).withColumns(sam.placement())


def primary_records(records: DataFrame) -> DataFrame:
    return top_n_per_group(
        with_mate(records).where(sam.is_primary()), READ_KEY, ["rec_id"]
    )


def primary_pairs(records: DataFrame, *fields: str | Column) -> DataFrame:
    """Return one row per template with primary records for both mates, as structs `first` and `second`.

    Each struct contains `rec_id`, `mapped`, the placement columns, `five_prime` and any extra `fields`.
    """
    primary = (
        with_mate(records)
        .where(sam.is_primary())
        .withColumns(sam.placement() | {"mapped": sam.is_mapped()})
    )
    record = struct(
        "rec_id", "mapped", *sam.placement(), five_prime().alias("five_prime"), *fields
    )
    return (
        primary.select(*READ_KEY, record.alias("record"))
        .groupBy(*TEMPLATE_KEY)
        .agg(
            expr("min(if(mate = 1, record, NULL)) AS first"),
            expr("min(if(mate = 2, record, NULL)) AS second"),
        )
        .where("first IS NOT NULL AND second IS NOT NULL")
    )


def explode_pair_directions(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return two rows per pair, each with one record as `own` and its mate as `other`."""
    return pairs.selectExpr(
        *TEMPLATE_KEY,
        *extra_columns,
        "stack(2, first, second, second, first) AS (own, other)",
    )


def with_contig(records: DataFrame, contigs: DataFrame, *columns: str) -> DataFrame:
    """Left-join sequence dictionary `columns` on `rname`; they are null for unknown contigs."""
    return records.join(
        contigs.select(col("contig").alias("rname"), *columns), "rname", "left"
    )


def comparable_pairs(
    records: DataFrame, contigs: DataFrame, *fields: str | Column
) -> DataFrame:
    """Return the `primary_pairs` where both records map within a contig and `seq` length matches the CIGAR."""
    is_comparable = (
        col("mapped")
        & sam.seq_length_matches_cigar()
        & (col("ref_end") <= col("contig_len"))
    )
    pairs = primary_pairs(
        with_contig(records, contigs, "contig_len"),
        is_comparable.alias("comparable"),
        *fields,
    )
    return pairs.where("first.comparable AND second.comparable")


def coordinate_order(tiebreaker: str = "rec_id") -> list[Column]:
    """Return sort keys that order records by `contig_id` and position, with unknown contigs last."""
    keys = [
        "contig_id IS NULL",
        "contig_id",
        "if(contig_id IS NULL, 0, pos)",
        tiebreaker,
    ]
    return [expr(key) for key in keys]


def name_order() -> list[Column]:
    """Return sort keys that order records by `qname` and mate number, with each read's primary records first."""
    return [col("qname"), sam.mate_number(), ~sam.is_primary(), col("rec_id")]


def is_recoverable() -> Column:
    """Return whether a record contains the full read: `seq` is present and not hard-clipped."""
    return expr("seq != '*' AND NOT contains(cigar, 'H')")


def recover_reads(records: DataFrame) -> DataFrame:
    """Reconstruct the reads as sequenced, with `read_group` and whether both mates were recovered (`paired`)."""
    recoverable = primary_records(records).where(is_recoverable())
    cleaned = recoverable.withColumns(
        {"seq": normalise("seq"), "qual": nullif(usable_qual(), lit("*"))}
    )
    read = struct(
        "mate",
        orient_sequence("seq", sam.is_reverse()).alias("seq"),
        orient_qual("qual", sam.is_reverse()).alias("qual"),
        sam.tag("RG").alias("read_group"),
    )
    return (
        cleaned.groupBy(*TEMPLATE_KEY)
        .agg(
            collect_list(read).alias("reads"), expr("count_if(mate > 0) = 2 AS paired")
        )
        .select(*TEMPLATE_KEY, inline("reads"), "paired")
        .withColumn("paired", expr("paired AND mate > 0"))
    )


def with_hits(records: DataFrame) -> DataFrame:
    """Explode each record into its reported alignment (`hit_no` 0) and its XA entries (numbered from 1).

    Each row has a `hit` struct of (rname, is_rev, pos, cigar, nm).
    """
    record_hit = struct(
        "rname",
        sam.is_reverse().alias("is_rev"),
        "pos",
        "cigar",
        sam.int_tag("NM").alias("nm"),
    )
    hits = concat(array(record_hit), coalesce(sam.alternative_hits(), array()))
    return records.select("*", posexplode(hits).alias("hit_no", "hit"))


def hit_sam_fields() -> dict[str, Column]:
    """Return the SAM fields for a record's `hit`, reverse-complementing the read if the strand differs."""
    strand_differs = col("hit.is_rev") != sam.is_reverse()
    fields = {name: col(f"hit.{name}") for name in ["rname", "pos", "cigar"]}
    return fields | {
        "seq": orient_sequence("seq", strand_differs),
        "qual": orient_qual("qual", strand_differs),
    }


def expand_alternatives(records: DataFrame) -> DataFrame:
    """Return every record, followed by a secondary record for each of its XA entries."""
    is_xa_hit = col("hit_no") > 0
    secondary_fields = {
        "flag": col("flag").bitwiseAND(READ_FLAG_MASK)
        + sam.SECONDARY
        + sam.flag_if("hit.is_rev", sam.REVERSE),
        "mapq": lit(0),
        "tlen": lit(0),
        "tags": sam.make_tags({"NM:i": "hit.nm"}),
    }
    overrides = {
        name: when(is_xa_hit, value).otherwise(col(name))
        for name, value in secondary_fields.items()
    }
    return (
        with_hits(records)
        .withColumns(hit_sam_fields() | overrides | {"nm": col("hit.nm")})
        .drop("hit")
    )
