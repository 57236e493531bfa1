"""Column functions that compare normalised bases. They run as vectorised Arrow kernels."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, length, lit

from strandline.functions.common import ColumnOrName
from strandline.kernels import banded, columns, local_hits, ungapped
from strandline.options import Scoring

PINNED = banded.PINNED


def arrow_function(kernel: Callable, returns: str, **settings) -> Callable[..., Column]:
    """Wrap a kernel as a column function.

    All kernels are deterministic. Declaring otherwise keeps the optimizer from copying the call
    into every filter on its result.
    """

    def call(*arrays):
        return kernel(*arrays, **settings)

    call.__name__ = kernel.__name__
    return arrow_udf(call, returns).asNondeterministic()


def best_alignment(
    query: ColumnOrName,
    target: ColumnOrName,
    scoring: Scoring,
    band: tuple[ColumnOrName, ColumnOrName] | None = None,
    clip_penalties: tuple[Column | int, Column | int] = (0, 0),
    runner_up: bool = False,
) -> Column:
    """The best alignment as (score, nm, q_start, q_end, t_start, t_end, runner_up, tie_reach, cigar).

    `band` gives the lowest and highest diagonal, target minus query position, and is all of them by
    default. Clipping the query's left or right end costs the respective penalty; `PINNED` instead
    ties that end of both sequences together.
    """
    low, high = band or (-length(query), length(target))
    returns = """score int, nm int, q_start int, q_end int, t_start int, t_end int, runner_up int, tie_reach int,
        cigar string"""
    function = arrow_function(
        banded.align, returns, scoring=scoring, runner_up=runner_up
    )
    return function(query, target, low, high, *map(lit, clip_penalties))


def banded_alignments(
    query: Column,
    target: str,
    scoring: Scoring,
    band: tuple,
    clip_penalties: tuple,
    may_shift: Column,
    min_rest: float,
) -> Column:
    """Like `best_alignment`, followed by the alignments that score `min_rest` on the rest of the query.

    Where the row `may_shift`, each has the `tandem_score` of its best shifted rival.
    """
    item = "score int, nm int, t_start int, t_end int, cigar string, q_start int, q_end int, tandem_score int"
    function = arrow_function(
        local_hits.local_hits,
        f"array<struct<{item}>>",
        scoring=scoring,
        min_rest=min_rest,
    )
    return function(query, target, *band, *clip_penalties, may_shift)


def first_best_alignment(
    query: ColumnOrName, target: ColumnOrName, scoring: Scoring
) -> Column:
    """(score, t_start, t_end, runner_up) of the best local alignment that ends first, and then starts last."""
    returns = "score int, t_start int, t_end int, runner_up int"
    return arrow_function(banded.first_best, returns, scoring=scoring)(query, target)


def best_shifted_score(
    query: str, target: str, cigar: str, span: tuple[Column, Column], scoring: Scoring
) -> Column:
    """The best local score that puts no base where the clip-free cigar over this span of the target does."""
    function = arrow_function(local_hits.shifted_scores, "int", scoring=scoring)
    return function(query, target, cigar, *span, -length(query), length(target))


def count_differences(
    cigar: ColumnOrName, bases: ColumnOrName, span: ColumnOrName
) -> Column:
    """(mismatches, ambiguous) among the aligned columns."""
    return arrow_function(columns.count_differences, "mismatches int, ambiguous int")(
        cigar, bases, span
    )


def best_extension(
    query: ColumnOrName, target: ColumnOrName, scoring: Scoring
) -> Column:
    """Aligning prefixes of both: (best_gain, best_len, end_gain)."""
    return arrow_function(
        banded.extend, "best_gain int, best_len int, end_gain int", scoring=scoring
    )(query, target)


def md_tag(cigar: ColumnOrName, bases: ColumnOrName, span: ColumnOrName) -> Column:
    return arrow_function(columns.md_tags, "string")(cigar, bases, span)


def count_matches(query: ColumnOrName, target: ColumnOrName) -> Column:
    """(matches, ambiguous) between equally long strings."""
    return arrow_function(ungapped.count_columns, "matches int, ambiguous int")(
        query, target
    )


def exact_match_runs(query: ColumnOrName, target: ColumnOrName, min_len: int) -> Column:
    """The maximal runs (start, end) of matches between equally long strings."""
    return arrow_function(
        ungapped.equal_runs, "array<struct<start: int, end: int>>", min_len=min_len
    )(query, target)


def adapter_start(
    bases: ColumnOrName, adapter: ColumnOrName, min_overlap: int, bases_per_error: int
) -> Column:
    function = arrow_function(
        ungapped.adapter_starts,
        "int",
        min_overlap=min_overlap,
        bases_per_error=bases_per_error,
    )
    return function(bases, adapter)


def best_overlaps(
    first: ColumnOrName, second: ColumnOrName, scoring: Scoring
) -> Column:
    """(score, size, second_score, second_size) of the first string's end laid over the second's start."""
    returns = "score int, size int, second_score int, second_size int"
    function = arrow_function(
        ungapped.best_overlaps, returns, match=scoring.match, mismatch=scoring.mismatch
    )
    return function(first, second)
