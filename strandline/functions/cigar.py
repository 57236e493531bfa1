"""Column expressions for CIGAR strings: M alignment match, I insertion, D deletion, S soft clip, H hard clip.

None of them fails on malformed input, so the optimizer can safely reorder them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    expr,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    transform,
    when,
)

from strandline.functions.common import ColumnOrName, to_column

_LENGTH = "0*(?:[1-9][0-9]{0,7}|100000000)"
_WELL_FORMED_PATTERN = rf"^(?=[^M]*M)(?:{_LENGTH}H)?(?:{_LENGTH}S)?(?:{_LENGTH}[MID])++(?:{_LENGTH}S)?(?:{_LENGTH}H)?\z"


def is_well_formed(cigar: ColumnOrName) -> Column:
    """Check that a CIGAR matches [H][S](M, I or D)...[S][H], with at least one M and lengths from 1 to 10^8."""
    return to_column(cigar).rlike(_WELL_FORMED_PATTERN)


def total(cigar: ColumnOrName, ops: str) -> Column:
    """Sum the lengths of the operations listed in `ops`."""
    lengths = regexp_extract_all(cigar, lit(f"([0-9]{{1,9}})[{ops}]")).cast(
        "array<long>"
    )
    return aggregate(lengths, expr("0L"), lambda acc, length: acc + length)


def span(cigar: ColumnOrName) -> Column:
    """Return the number of reference positions covered."""
    return total(cigar, "MD")


def count_gaps(cigar: ColumnOrName) -> Column:
    return regexp_count(cigar, lit("[ID]"))


def leading_clips(cigar: ColumnOrName) -> Column:
    return regexp_extract(cigar, "^(?:[0-9]+H)?(?:[0-9]+S)?", 0)


def trailing_clips(cigar: ColumnOrName) -> Column:
    return regexp_extract(cigar, r"[MID]((?:[0-9]+S)?(?:[0-9]+H)?)\z", 1)


def left_clip(cigar: ColumnOrName, ops: str = "SH") -> Column:
    return total(leading_clips(cigar), ops)


def right_clip(cigar: ColumnOrName, ops: str = "SH") -> Column:
    return total(trailing_clips(cigar), ops)


def without_clips(cigar: ColumnOrName) -> Column:
    return regexp_replace(cigar, "[0-9]+[SH]", "")


def format_operation(length: ColumnOrName, op: str) -> Column:
    """Format a CIGAR operation, or return an empty string if its length is 0."""
    return when(
        to_column(length) > 0, concat(to_column(length).cast("string"), lit(op))
    ).otherwise("")


def with_clips(
    left_len: ColumnOrName, cigar: ColumnOrName, right_len: ColumnOrName, op: str = "S"
) -> Column:
    return concat(
        format_operation(left_len, op), cigar, format_operation(right_len, op)
    )


def merge_adjacent_operations(cigar: ColumnOrName) -> Column:
    """Merge adjacent operations of the same type, returning a CIGAR without clips."""
    runs = regexp_extract_all(
        cigar, lit("|".join(f"(?:[0-9]++{op})++" for op in "MID")), 0
    )
    return array_join(
        transform(runs, lambda run: concat(total(run, "MID"), right(run, lit(1)))), ""
    )


def parse_operations(cigar: str) -> Column:
    """Parse a CIGAR into an array of (op, size, query, ref), where `query` and `ref` are start offsets.

    The `query` offset includes both soft-clipped and hard-clipped bases.
    """
    return expr(f"""
        aggregate(
            zip_with(regexp_extract_all({cigar}, '[0-9]([MIDSH])'),
                     regexp_extract_all({cigar}, '([0-9]{{1,9}})[MIDSH]'),
                     (op, size) -> named_struct('op', op, 'size', bigint(size))),
            named_struct('query', 0L, 'ref', 0L,
                         'steps', CAST(array() AS array<struct<op: string, size: long, query: long, ref: long>>)),
            (walk, step) -> named_struct(
                'query', walk.query + if(step.op = 'D', 0, step.size),
                'ref', walk.ref + if(step.op IN ('M', 'D'), step.size, 0),
                'steps', array_append(
                    walk.steps, named_struct('op', step.op, 'size', step.size, 'query', walk.query, 'ref', walk.ref))),
            walk -> walk.steps)""")
