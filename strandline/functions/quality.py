"""Column expressions for base quality scores and read headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from strandline.functions.common import ColumnOrName, to_column

STANDARD_OFFSET = 33
LEGACY_OFFSET = 64
_LEGACY_CODES = "".join(map(chr, range(32, 256)))
_STANDARD_CODES = "".join(
    chr(ord(code) - LEGACY_OFFSET + STANDARD_OFFSET) for code in _LEGACY_CODES
)


def usable_qual() -> Column:
    """Return `qual` if it has the same length as `seq`, otherwise null."""
    return when(length("qual") == length("seq"), col("qual"))


def to_phred33(qual: ColumnOrName, offset: ColumnOrName) -> Column:
    """Convert a quality string encoded with `offset` (33 or 64) to Phred+33."""
    converted = translate(qual, _LEGACY_CODES, _STANDARD_CODES)
    return when(to_column(offset) == LEGACY_OFFSET, converted).otherwise(
        to_column(qual)
    )


def orient_qual(qual: str, should_reverse: Column) -> Column:
    return when(should_reverse, reverse(qual)).otherwise(col(qual))


def decode_phred_scores(qual: ColumnOrName) -> Column:
    """Decode a Phred+33 quality string into an array of integer scores."""
    scores = transform(split(qual, ""), lambda code: F.ascii(code) - STANDARD_OFFSET)
    return when(to_column(qual) == "", array()).otherwise(scores)


def count_at_least(qual: ColumnOrName, min_quality: int) -> Column:
    """Count the bases in a Phred+33 quality string that score at least `min_quality`."""
    return length(
        regexp_replace(qual, rf"[\x00-\x{STANDARD_OFFSET + min_quality - 1:02x}]+", "")
    )


def header_name(header: ColumnOrName) -> Column:
    """Extract the name from a FASTA or FASTQ header: the text between the marker and the first space or tab."""
    return regexp_extract(header, r"^.([^ \t]*)", 1)


def header_comment(header: ColumnOrName) -> Column:
    """Extract the text after the header's first space or tab, or null if there is none."""
    return nullif(regexp_extract(header, r"(?s)[ \t](.*)", 1), lit(""))


def without_mate_suffix(name: ColumnOrName, digits: str = "0-9") -> Column:
    """Strip a trailing slash and digit, unless they make up the entire name."""
    return regexp_replace(name, rf"(?!^)/[{digits}]\z", "")


def failed_instrument_filter(comment: ColumnOrName) -> Column:
    """Check whether the read failed the instrument filter, indicated by a Y after the comment's first colon."""
    return coalesce(to_column(comment).rlike("^[^:]*:Y"), lit(False))
