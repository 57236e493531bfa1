"""Exact substring deduplication across a corpus, using merged Burrows-Wheeler transforms.

A single corpus-wide index would need a shuffle per refinement pass. Instead, every window of
`min_bytes` is keyed by its anchor (minimizer), the substring with the smallest hash. Identical windows
have the same anchor, so the index can be partitioned by anchor without losing matches. Consecutive
windows that share an anchor are shuffled as one piece. Pieces whose anchor occurs only once cannot
repeat and are never indexed; identical pieces are indexed once, with a copy count. Consecutive anchors
in a text share an index, in which their overlapping pieces are merged back into a contiguous range.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from strandline.kernels.arrays import expand_ranges
from strandline.llm import bwt
from strandline.llm.batches import (
    SLICE_BYTES,
    flatten_bytes,
    marked_runs,
    rolling_hashes,
    run_starts,
    reduce_sliding_windows,
    text_chunks,
    slice_by_weight,
)
from strandline.llm.corpus import doc_id, row_key, text_bytes
from strandline.plans.intervals import with_islands
from strandline.plans.skew import salted_join
from strandline.plans.workspace import (
    BROADCAST_ROWS,
    broadcast_if_small,
    materialize_table,
    prevent_broadcast,
)

# Anchors whose distinct pieces exceed this size (e.g. at the edge of a common passage) are split using longer anchors.
SKEW_THRESHOLD_BYTES = 1 << 20
# Anchor lengths to try in order, as percentages of the window width. The last one leaves no skewed anchors.
ANCHOR_PERCENTS = (32, 90, 100)
# Anchors are batched into one index up to this size; the index is built from two shards.
MERGE_BYTES = 126_000
_PIECE_KEY = ["anchor", "fingerprint"]
_POSITION_KEY = ["key", "start"]


def remove_repeats(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones and those in duplicate rows. Returns doc_id,
    n_bytes, spans (start and end of each maximal removed range) and kept for each document. The `kept`
    column is binary because a span boundary can fall inside a multi-byte character.
    """
    texts = documents.select(row_key(documents).alias("key"), doc_id(), text_bytes())
    eligible_texts = texts.where(F.length("text") >= min_bytes).select(
        "key", "text", lit(1).alias("copies")
    )
    anchor_lengths = sorted(
        {-(-min_bytes * percent // 100) for percent in ANCHOR_PERCENTS}
    )
    spans = materialize_table(
        _merge_windows_into_spans(
            _find_repeated_windows(eligible_texts, min_bytes, anchor_lengths), min_bytes
        ),
        "spans",
    )
    n_spans = spans.agg(zeroifnull(F.sum(size("start")))).first()[0]
    texts_with_spans = texts.join(
        broadcast_if_small(spans, n_spans), "key", "left"
    ).withColumns(
        {col_name: coalesce(col_name, array()) for col_name in ("start", "end")}
    )
    retained_segments = zip_with(
        array_prepend("end", 0),
        array_append("start", F.length("text")),
        lambda start, end: substring("text", start + 1, end - start).cast("string"),
    )
    return texts_with_spans.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        arrays_zip("start", "end").alias("spans"),
        array_join(retained_segments, "").cast("binary").alias("kept"),
    )


def _merge_windows_into_spans(windows: DataFrame, width: int) -> DataFrame:
    """Merge overlapping or adjacent windows into byte spans and return their start and end offsets per key."""
    starts, ends = col("starts"), col("ends")
    return (
        windows.groupBy("key")
        .agg(
            sort_array(collect_set("first")).alias("starts"),
            sort_array(collect_set(col("last") + width)).alias("ends"),
        )
        .select(
            "key",
            F.filter(
                starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
            ).alias("start"),
            F.filter(
                ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
            ).alias("end"),
        )
    )


def _find_repeated_windows(
    texts: DataFrame, width: int, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Find repeated windows in (key, text, copies) rows and return ranges of start offsets as (key, first, last)."""
    anchor_length, *remaining_lengths = anchor_lengths
    schema = f"""key {texts.schema["key"].dataType.simpleString()}, copies int, start int, size int,
        anchor long, fingerprint long, recurs boolean"""
    split_texts = partial(_cut_into_pieces, width=width, anchor_length=anchor_length)
    pieces = materialize_table(texts.mapInArrow(split_texts, schema), "pieces")
    anchor_counts = pieces.groupBy("anchor").agg(
        F.sum(col("copies") + col("recurs").cast("int")).alias("seen")
    )
    candidates = salted_join(
        pieces.drop("recurs"),
        anchor_counts.where("seen > 1"),
        ["anchor"],
        _POSITION_KEY,
        "left_semi",
    )
    candidates = materialize_table(candidates, "candidates")

    distinct_pieces = candidates.groupBy(*_PIECE_KEY, "size").agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
        F.min(struct("key", "start")).alias("source"),
    )
    distinct_pieces = materialize_table(
        distinct_pieces.select(*_PIECE_KEY, "size", "copies", "source.*"),
        "distinct-pieces",
    )
    anchor_sizes = distinct_pieces.groupBy("anchor").agg(
        F.sum("size").alias("volume"), F.min(struct("key", "start")).alias("home")
    )
    anchor_sizes = materialize_table(anchor_sizes, "anchors")
    is_skewed = (col("volume") > SKEW_THRESHOLD_BYTES) & lit(bool(remaining_lengths))
    skewed_anchors = anchor_sizes.where(is_skewed)

    groups = (
        _with_range_text(
            _plan_index_ranges(distinct_pieces, anchor_sizes.where(~is_skewed)), texts
        )
        .groupBy("group")
        .agg(collect_set(struct("pieces", "text")).alias("stretches"))
    )
    repeats = groups.mapInArrow(
        partial(_find_repeats_in_partition, width=width),
        "anchor long, fingerprint long, first int, last int",
    )
    if not skewed_anchors.isEmpty():
        skewed_texts = _with_range_text(
            distinct_pieces.join(skewed_anchors, "anchor", "left_semi"), texts
        )
        skewed_texts = skewed_texts.select(
            struct(*_PIECE_KEY).alias("key"), "text", "copies"
        ).distinct()
        skewed_repeats = _find_repeated_windows(
            materialize_table(skewed_texts, "crowded-pieces"), width, remaining_lengths
        )
        repeats = repeats.union(skewed_repeats.select("key.*", "first", "last"))
    occurrences = salted_join(candidates, repeats, _PIECE_KEY, _POSITION_KEY)
    return occurrences.selectExpr(
        "key", "start + first AS first", "start + last AS last"
    )


def _plan_index_ranges(pieces: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return the text ranges to index for each anchor group, as (key, start, size, group, pieces).

    A group holds consecutive anchors from one `home` text and exceeds `MERGE_BYTES` by at most one anchor.
    """
    cumulative_bytes = F.sum("volume").over(
        Window.partitionBy("home.key").orderBy("home.start")
    )
    groups = anchors.select(
        "anchor",
        xxhash64("home.key", floor(cumulative_bytes / MERGE_BYTES)).alias("group"),
    )
    assigned_pieces = (
        pieces.join(prevent_broadcast(groups), "anchor")
        .withColumn("end", expr("start + size"))
        .repartition("key")
    )
    piece = struct(expr("start - island AS offset"), "size", "copies", *_PIECE_KEY)
    return (
        with_islands(assigned_pieces, ["key", "group"], ("start", "end"))
        .groupBy("key", "group", col("island").alias("start"))
        .agg(
            expr("max(end - island) AS size"),
            sort_array(collect_list(piece)).alias("pieces"),
        )
    )


def _with_range_text(ranges: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace (key, start, size) with a `text` column holding the bytes in that range."""
    ranges_by_key = ranges.groupBy("key").agg(
        collect_list(struct(*ranges.drop("key").columns)).alias("wanted")
    )
    ranges_by_key = materialize_table(ranges_by_key, "wanted-pieces")
    if ranges_by_key.count() <= BROADCAST_ROWS:
        texts = texts.join(broadcast(ranges_by_key.select("key")), "key", "left_semi")

    def attach_text(span: Column) -> Column:
        return span.withField(
            "text", substring("text", span.start + 1, span.size)
        ).dropFields("start", "size")

    return texts.join(prevent_broadcast(ranges_by_key), "key").select(
        inline(transform("wanted", attach_text))
    )


def _anchor_runs(
    data: np.ndarray, width: int, anchor_length: int, split_points: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that share an anchor, also breaking runs at `split_points`.

    Returns arrays of each run's start, window count, anchor, and whether the anchor recurs within the run.
    """
    hashes = rolling_hashes(data, anchor_length)
    anchors = reduce_sliding_windows(
        hashes, width - anchor_length + 1, lambda a, b, _: np.minimum(a, b)
    )
    is_run_start = run_starts(anchors)
    is_run_start[
        split_points[(split_points >= 0) & (split_points < len(is_run_start))]
    ] = True
    # Periodic text can keep the same anchor indefinitely, so split long runs to bound the piece size.
    starts = np.flatnonzero(is_run_start)
    lengths = np.diff(starts, append=len(is_run_start))
    for start, length in zip(starts[lengths > width], lengths[lengths > width]):
        is_run_start[start : start + length : width] = True
    starts = np.flatnonzero(is_run_start)
    continues_past_anchor = (hashes[: len(anchors)] == anchors) & ~np.append(
        is_run_start[1:], True
    )
    recurs = np.logical_or.reduceat(continues_past_anchor, starts)
    return (
        starts,
        np.diff(starts, append=len(is_run_start)),
        anchors[starts].view(np.int64),
        recurs,
    )


def _cut_into_pieces(
    batches: Iterator[pa.RecordBatch], width: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        split_points = np.concatenate([offsets, offsets - width + 1])
        runs = []
        for begin, end in _chunk_byte_ranges(offsets, width):
            starts, *rest = _anchor_runs(
                data[begin:end], width, anchor_length, split_points - begin
            )
            runs.append((starts + begin, *rest))
        starts, n_windows, anchors, recurs = map(np.concatenate, zip(*runs))
        row_indices, ends = (
            np.searchsorted(offsets, starts, "right") - 1,
            starts + n_windows + width - 1,
        )
        text = data.tobytes()
        fingerprints = [
            xxhash.xxh3_64_intdigest(text[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "key": chunk["key"].take(row_indices),
                "copies": chunk["copies"].take(row_indices),
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "anchor": anchors,
                "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
                "recurs": recurs,
            }
        ).filter(ends <= offsets[row_indices + 1])


def _chunk_byte_ranges(offsets: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """Yield byte ranges that cover each window exactly once. A text's split points are independent of adjacent texts."""
    start_row = 0
    while start_row < len(offsets) - 1:
        end_row = max(
            np.searchsorted(offsets, offsets[start_row] + SLICE_BYTES, "right") - 1,
            start_row + 1,
        )
        for begin in range(
            offsets[start_row], offsets[end_row] - width + 1, SLICE_BYTES
        ):
            yield begin, min(begin + SLICE_BYTES + width - 1, offsets[end_row])
        start_row = end_row


def _find_repeats_in_partition(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, offsets = flatten_bytes(batch["stretches"].values.field("text"))
        for groups in slice_by_weight(
            batch, np.diff(offsets[batch["stretches"].offsets]), MERGE_BYTES
        ):
            yield _find_repeats_in_ranges(groups["stretches"].flatten(), width)


def _find_repeats_in_ranges(ranges: pa.StructArray, width: int) -> pa.RecordBatch:
    """Return the runs of repeated windows within each piece. Windows outside all pieces have zero weight."""
    data, offsets = flatten_bytes(ranges.field("text"))
    piece_lists = ranges.field("pieces")
    pieces = piece_lists.flatten()
    starts = (
        np.repeat(offsets[:-1], piece_lists.value_lengths())
        + pieces.field("offset").to_numpy()
    )
    n_windows = pieces.field("size").to_numpy() - width + 1
    weights = np.zeros(len(data))
    weights[expand_ranges(starts, n_windows)] = np.repeat(
        pieces.field("copies").to_numpy(), n_windows
    )
    shard_boundary = offsets[1:-1][offsets[1:-1] >= len(data) // 2][:1]
    is_repeated = (
        bwt.occurrences(np.split(data, shard_boundary), weights, width) > 1
    ) & (weights > 0)
    first, last = marked_runs(is_repeated, starts)
    piece_indices = np.searchsorted(starts, first, "right") - 1
    return pa.record_batch(
        {
            "anchor": pieces.field("anchor").take(piece_indices),
            "fingerprint": pieces.field("fingerprint").take(piece_indices),
            "first": (first - starts[piece_indices]).astype(np.int32),
            "last": (last - starts[piece_indices]).astype(np.int32),
        }
    )
