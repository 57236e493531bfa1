"""Split reads into shards, partitions and batches without separating mates."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    struct,
)

from strandline.plans.ordering import number_rows, with_prefix_aggregates
from strandline.plans.workspace import materialize

DEFAULT_BATCH_BASES = 10_000_000
DEFAULT_BATCH_FRAGMENTS = 262_144
SEGMENT_BASES = 200_000_000

_SERIES_KEY = ["base_limit", "run_id"]
_SEGMENT_KEY = [*_SERIES_KEY, "stretch_end"]


def repartition_fragments(
    reads: DataFrame,
    fragment_key: Sequence[str],
    partitions: int = 0,
    sort: bool = False,
) -> DataFrame:
    """Hash-partition reads by fragment into `partitions` (0 skips repartitioning) and optionally sort within each."""
    if partitions < 0:
        raise ValueError("partitions must not be negative")
    partitioned = reads.repartition(partitions, *fragment_key) if partitions else reads
    return (
        partitioned.sortWithinPartitions(*fragment_key, "mate") if sort else partitioned
    )


def _with_fragment_number(reads: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Add `frag_no`, the rank of each read's fragment by `frag_id` within its group."""
    fragments = reads.groupBy(*group_key, "frag_id").agg(
        collect_list(struct("*")).alias("mates")
    )
    return number_rows(fragments, group_key, ["frag_id"], "frag_no").select(
        "frag_no", inline("mates")
    )


def shard(reads: DataFrame, n_shards: int) -> DataFrame:
    """Shard fragments round-robin, adding `shard_no` and `shard_pos`. Shard sizes differ by at most one fragment."""
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    sharded = _with_fragment_number(reads, []).withColumn(
        "shard_no", expr(f"int(frag_no % {n_shards})")
    )
    return with_prefix_aggregates(
        sharded, ["shard_no"], ["frag_no", "mate"], {"shard_pos": lit(1)}, dense=True
    ).drop("frag_no")


def batches_by_count(
    reads: DataFrame, limits: Sequence[int] = (DEFAULT_BATCH_FRAGMENTS,)
) -> DataFrame:
    """For each limit, split each run in `frag_id` order into batches of that many fragments."""
    return (
        _with_fragment_number(
            reads.select("run_id", "frag_id", length("seq").alias("size")), ["run_id"]
        )
        .withColumn("fragment_limit", _explode_limits(limits))
        .groupBy(
            "fragment_limit", "run_id", expr("frag_no DIV fragment_limit AS batch_no")
        )
        .agg(
            F.min("frag_id").alias("first_frag_id"),
            F.max("frag_id").alias("last_frag_id"),
            count("*").alias("n_reads"),
            F.sum("size").alias("n_bases"),
        )
    )


def _explode_limits(limits: Sequence[int]) -> Column:
    if min(limits) < 1:
        raise ValueError("limits must be positive")
    return explode(lit(sorted(set(limits))).cast("array<long>"))


class _RunSegment:
    """The fragments that can end a batch starting within one segment of a run's bases.

    A batch is identified by its start offset (the `opened` column): the number of bases before it in the run.
    """

    def __init__(self, fragments: pa.Table):
        self.fragments = fragments.sort_by("frag_id")
        self.key = {name: fragments[name][0].as_py() for name in _SERIES_KEY}
        self.end = fragments["stretch_end"][0].as_py()
        self.before, self.after = (
            self.fragments[name].to_numpy() for name in ("before", "after")
        )

    def closer(self, start_offsets: np.ndarray) -> np.ndarray:
        """Return the index of the fragment that fills each batch, or one past the last if the run ends first."""
        return np.searchsorted(self.after, start_offsets + self.key["base_limit"])

    def table(self, **columns: np.ndarray) -> pa.Table:
        n_rows = len(next(iter(columns.values())))
        return pa.table(
            {name: np.full(n_rows, value) for name, value in self.key.items()} | columns
        )


def _compute_segment_transitions(fragments: pa.Table) -> pa.Table:
    """Map each possible offset of a segment's first batch to that of the next segment, counting the batches between."""
    segment = _RunSegment(fragments)
    start = fragments["stretch_start"][0].as_py()
    entry_offsets = segment.after[
        (segment.after >= start) & (segment.before < start + segment.key["base_limit"])
    ]
    entry_offsets = (
        np.unique(entry_offsets[entry_offsets < segment.end])
        if start
        else np.zeros(1, np.int64)
    )
    exit_offsets = entry_offsets.copy()
    n_batches = np.zeros(len(entry_offsets), np.int64)
    end_sentinel = np.iinfo(np.int64).max
    end_offsets = np.append(segment.after, end_sentinel)
    while (in_segment := exit_offsets < segment.end).any():
        exit_offsets[in_segment] = end_offsets[segment.closer(exit_offsets[in_segment])]
        n_batches += in_segment
    has_next = exit_offsets != end_sentinel
    return segment.table(
        opened=entry_offsets[has_next],
        reached=exit_offsets[has_next],
        n_batches=n_batches[has_next],
    )


def _compute_segment_batches(fragments: pa.Table) -> pa.Table:
    """Return the batches that start in a segment, given the offset and number of its first batch."""
    segment = _RunSegment(fragments)
    first = int(np.searchsorted(segment.before, fragments["opened"][0].as_py()))
    bounds = [first]
    while bounds[-1] < len(segment.before) and segment.before[bounds[-1]] < segment.end:
        bounds.append(
            min(
                int(segment.closer(segment.before[bounds[-1]])) + 1, len(segment.before)
            )
        )
    first = np.array(bounds[:-1], np.int64)
    last = np.array(bounds[1:], np.int64) - 1
    frag_id = segment.fragments["frag_id"].to_numpy()
    cumulative_reads = np.append(0, np.cumsum(segment.fragments["n_reads"].to_numpy()))
    return segment.table(
        batch_no=fragments["batch_no"][0].as_py() + np.arange(len(first)),
        first_frag_id=frag_id[first],
        last_frag_id=frag_id[last],
        n_reads=cumulative_reads[last + 1] - cumulative_reads[first],
        n_bases=segment.after[last] - segment.before[first],
    )


def _find_reachable_starts(starts: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return every (opened, batch_no) reachable from `starts`, using pointer doubling over the transitions."""
    join_key = [*_SERIES_KEY, "opened"]
    while not transitions.isEmpty():
        next_starts = starts.join(transitions, join_key).selectExpr(
            *_SERIES_KEY, "reached AS opened", "batch_no + n_batches AS batch_no"
        )
        starts = materialize(starts.unionByName(next_starts))
        next_transitions = transitions.selectExpr(
            *_SERIES_KEY, "opened AS reached", "reached AS beyond", "n_batches AS more"
        )
        doubled = transitions.join(next_transitions, [*_SERIES_KEY, "reached"])
        transitions = materialize(
            doubled.selectExpr(
                *join_key, "beyond AS reached", "n_batches + more AS n_batches"
            )
        )
    return starts


def batches_by_bases(
    reads: DataFrame,
    limits: Sequence[int] = (DEFAULT_BATCH_BASES,),
    stretch_bases: int = SEGMENT_BASES,
) -> DataFrame:
    """For each limit, split each run in `frag_id` order into batches that end once they reach that many bases.

    A batch's start depends on all earlier batches. To avoid processing a run in a single task, it is split
    into segments of `stretch_bases`, and each segment computes a transition for every possible first batch.
    Pointer doubling over these transitions then finds each segment's actual first batch.
    """
    sizes = reads.groupBy("run_id", "frag_id").agg(
        count("*").alias("n_reads"), F.sum(length("seq")).alias("size")
    )
    fragments = materialize(
        with_prefix_aggregates(sizes, ["run_id"], ["frag_id"], {"before": col("size")})
    )
    segment_indices = f"sequence(greatest(before - base_limit + 1, 0) DIV {stretch_bases}, after DIV {stretch_bases})"
    segments = (
        fragments.withColumn("after", expr("before + size"))
        .withColumn("base_limit", _explode_limits(limits))
        .withColumn(
            "stretch_start",
            explode(
                expr(f"transform({segment_indices}, nth -> nth * {stretch_bases})")
            ),
        )
        .withColumn("stretch_end", col("stretch_start") + stretch_bases)
    )
    key_schema = "base_limit long, run_id long"
    transitions = segments.groupBy(*_SEGMENT_KEY).applyInArrow(
        _compute_segment_transitions,
        f"{key_schema}, opened long, reached long, n_batches long",
    )
    run_starts = (
        segments.select(*_SERIES_KEY)
        .distinct()
        .selectExpr("*", "0L AS opened", "0L AS batch_no")
    )
    first_batches = _find_reachable_starts(run_starts, materialize(transitions))
    first_batches = first_batches.withColumn(
        "stretch_end", expr(f"(opened DIV {stretch_bases} + 1) * {stretch_bases}")
    )
    batch_schema = f"{key_schema}, batch_no long, first_frag_id long, last_frag_id long, n_reads long, n_bases long"
    return (
        segments.join(first_batches, _SEGMENT_KEY)
        .groupBy(*_SEGMENT_KEY)
        .applyInArrow(_compute_segment_batches, batch_schema)
    )
