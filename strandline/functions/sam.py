"""Column expressions for DataFrames with the mandatory SAM fields as columns and optional fields in a `tags` array."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    regexp_extract,
    signum,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from strandline.functions import cigar
from strandline.functions.common import ColumnOrName, to_column

FIELDS = [
    "qname",
    "flag",
    "rname",
    "pos",
    "mapq",
    "cigar",
    "rnext",
    "pnext",
    "tlen",
    "seq",
    "qual",
]

# SAM flag bits.
PAIRED = 1
PROPER_PAIR = 2
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST_MATE = 64
SECOND_MATE = 128
SECONDARY = 256
QC_FAIL = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048


def has_flag(mask: int, flag: ColumnOrName = "flag") -> Column:
    """Check whether any bit in `mask` is set."""
    return to_column(flag).bitwiseAND(mask) != 0


def flag_if(condition: ColumnOrName, mask: int) -> Column:
    return when(to_column(condition), mask).otherwise(0)


def is_reverse() -> Column:
    return has_flag(REVERSE)


def is_primary() -> Column:
    return ~has_flag(SECONDARY | SUPPLEMENTARY)


def is_mapped() -> Column:
    """Check that the record is not flagged unmapped and has a contig, a position and a well-formed CIGAR."""
    return expr(
        f"flag & {UNMAPPED} = 0 AND rname != '*' AND pos > 0"
    ) & cigar.is_well_formed("cigar")


def seq_length_matches_cigar() -> Column:
    return (col("seq") != "*") & (length("seq") == cigar.total("cigar", "MIS"))


def mate_number() -> Column:
    return expr(
        f"CASE WHEN flag & {FIRST_MATE} != 0 THEN 1 WHEN flag & {SECOND_MATE} != 0 THEN 2 ELSE 0 END"
    )


def placement() -> dict[str, Column]:
    """Return a mapped record's `contig`, `is_rev` and 0-based half-open span `ref_start`..`ref_end`."""
    start = col("pos") - 1
    return {
        "contig": col("rname"),
        "is_rev": is_reverse(),
        "ref_start": start,
        "ref_end": start + cigar.span("cigar"),
    }


def tag(name: str) -> Column:
    """Return the value of the first tag with the given name, or null if it is missing."""
    return expr(f"substring(get(filter(tags, tag -> tag LIKE '{name}:_:%'), 0), 6)")


def int_tag(name: str, data_type: str = "int") -> Column:
    """Parse a tag's value as an integer, returning null if it is missing or invalid."""
    return regexp_extract(tag(name), r"^[-+]?[0-9]+\z", 0).try_cast(data_type)


def float_tag(name: str) -> Column:
    float_pattern = r"^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z"
    return regexp_extract(tag(name), float_pattern, 0).try_cast("double")


def make_tags(values: dict[str, ColumnOrName]) -> Column:
    """Build a tags array from {"NM:i": value, ...}, omitting null values."""
    tags = [
        concat(lit(f"{name}:"), to_column(value).cast("string"))
        for name, value in values.items()
    ]
    return F.filter(array(*tags), lambda text: text.isNotNull())


def with_tags(values: dict[str, ColumnOrName]) -> Column:
    """Append the given tags to the record's existing tags."""
    return concat(coalesce("tags", array()), make_tags(values))


def strand_sign(is_rev: ColumnOrName) -> Column:
    return when(to_column(is_rev), "-").otherwise("+")


def alternative_hits() -> Column:
    """Parse the XA tag into an array of (rname, is_rev, pos, cigar, nm), skipping malformed entries."""
    entries = F.filter(
        split(tag("XA"), ";"),
        lambda entry: entry.rlike(r"^[^,]+,[-+][0-9]+,[^,]+,[0-9]+\z"),
    )
    hits = transform(
        transform(entries, lambda entry: split(entry, ",")),
        lambda parts: struct(
            parts[0].alias("rname"),
            parts[1].startswith("-").alias("is_rev"),
            substr(parts[1], lit(2)).try_cast("long").alias("pos"),
            parts[2].alias("cigar"),
            parts[3].try_cast("int").alias("nm"),
        ),
    )
    return F.filter(
        hits,
        lambda hit: cigar.is_well_formed(hit.cigar)
        & hit.pos.isNotNull()
        & hit.nm.isNotNull(),
    )


def format_sa_entry(nm: ColumnOrName) -> Column:
    """Format the record as an SA tag entry."""
    soft_cigar = translate("cigar", "H", "S")
    return concat(
        concat_ws(
            ",", "rname", "pos", strand_sign(is_reverse()), soft_cigar, "mapq", nm
        ),
        lit(";"),
    )


def template_length(read_five_prime: Column, mate_five_prime: Column) -> Column:
    """Return the signed distance between the mates' 5' ends, including both endpoints."""
    distance = mate_five_prime - read_five_prime
    return distance + signum(distance).cast("long")


def line() -> Column:
    """Format the record as a tab-delimited SAM line."""
    return concat_ws("\t", *FIELDS, expr("filter(tags, tag -> tag != '')"))
