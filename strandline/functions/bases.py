"""Column expressions for DNA sequences. Any character other than A, C, G or T (case-insensitive) is ambiguous."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    translate,
    when,
)

from strandline.functions.common import ColumnOrName, to_column

# IUPAC codes and their complements; S, W and N are self-complementary.
IUPAC_LETTERS = "ACGTRYKMBVDH"
IUPAC_COMPLEMENTS = "TGCAYRMKVBHD"


def normalise(seq: ColumnOrName) -> Column:
    """Convert a sequence to uppercase and replace ambiguous characters with N."""
    cleaned = regexp_replace(translate(seq, "acgt", "ACGT"), "[^ACGT]", "N")
    return when(to_column(seq).rlike(r"^[ACGTN]*+\z"), to_column(seq)).otherwise(
        cleaned
    )


def reverse_complement(seq: ColumnOrName) -> Column:
    """Return the reverse complement, preserving case and ambiguous characters."""
    return reverse(translate(seq, "ACGTacgt", "TGCAtgca"))


def reverse_complement_iupac(seq: ColumnOrName) -> Column:
    """Return the reverse complement of an uppercase sequence, including IUPAC ambiguity codes."""
    return reverse(translate(seq, IUPAC_LETTERS, IUPAC_COMPLEMENTS))


def orient_sequence(seq: str, should_reverse: Column) -> Column:
    return when(should_reverse, reverse_complement(seq)).otherwise(col(seq))


def count_ambiguous(seq: ColumnOrName) -> Column:
    return length(regexp_replace(seq, "[ACGTacgt]+", ""))


def split_into_chunks(text: ColumnOrName, width: int) -> Column:
    """Split a string of any length into chunks of up to `width` characters in a single pass."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{width}}}"), 0)
