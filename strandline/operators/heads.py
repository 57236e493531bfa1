"""Sort all suffixes by their head (the 29-base prefix), shuffling about six bytes per suffix.

Tiles are hash-partitioned into *chunks*, and heads are range-partitioned into *ranges*. Each chunk sends each
range its distinct heads in that range, sorted and without positions, and receives one result per head in the
same order. This avoids skew: a head with millions of copies adds at most one entry per chunk to its range.

This resolves most suffixes. The unresolved ones are returned in `open`, to be sorted by longer keys.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from strandline.kernels.arrays import N, to_list_array, start_offsets
from strandline.kernels.heads import (
    CODE,
    HEAD_LEN,
    SuffixHeads,
    extract_heads,
    head_length,
    merge_runs,
    pack,
    common_prefix_length,
    unpack,
)
from strandline.kernels.suffixes import CONTINUES
from strandline.plans.workspace import materialize_compact, parallelism

_SAMPLES_PER_RANGE = 256
# Bit flags for the suffixes sharing a head: one bit per preceding base, plus three probe/target bits.
_AFTER_N = 16
_LETTERS = 31
_PROBE = 32
_TARGET = 64
_TWO_TARGETS = 128


def _range_bounds(strands: DataFrame, n_tiles: int, n_ranges: int) -> np.ndarray:
    """Sample range bounds that split the distinct heads roughly evenly. They only affect load balancing."""
    offset = "int(pmod(xxhash64(text, start), size)) + 1"
    sampled = strands.sample(
        min(_SAMPLES_PER_RANGE * n_ranges / max(n_tiles, 1), 1.0), seed=0
    )
    sampled = sampled.selectExpr(
        f"substr(text, {offset}, {HEAD_LEN}) || 'N' AS text", "1 AS size", "lead"
    ).toArrow()
    heads = (
        np.unique(extract_heads(sampled).head)
        if len(sampled)
        else np.zeros(0, np.int64)
    )
    return (
        heads[np.arange(1, n_ranges) * len(heads) // n_ranges] if len(heads) else heads
    )


def _scatter_gather(
    strands: DataFrame,
    per_task: int,
    build_requests: Callable,
    handle_requests: Callable,
    apply_responses: Callable,
    added: str,
) -> DataFrame:
    """Run one request/response exchange and return the strands with `open` and the columns in the DDL `added`.

    `build_requests` yields a chunk's request to each range, `handle_requests` yields a range's response to each
    request, and `apply_responses` builds the output rows from a chunk and its responses, in range order.
    """
    strands = materialize_compact(strands, "strands")
    n_tiles, n_suffixes = strands.selectExpr("count(*)", "nvl(sum(size), 0)").first()
    n_tasks = max(
        min(parallelism(strands.sparkSession), n_tiles), -(-n_suffixes // per_task), 1
    )
    bounds = _range_bounds(strands, n_tiles, n_tasks)

    def scatter_requests(tiles: pa.Table) -> pa.Table:
        messages = list(build_requests(tiles, bounds))
        range_ids = np.arange(len(messages), dtype=np.int32)
        return pa.table(
            {
                "chunk": pa.repeat(tiles["chunk"][0], len(range_ids)),
                "part": range_ids,
                "message": messages,
            }
        )

    def process_range(requests: pa.Table) -> pa.Table:
        responses = handle_requests(*zip(*map(unpack, requests["message"].to_pylist())))
        return requests.drop_columns("message").append_column(
            "message", pa.array(list(responses))
        )

    def gather_responses(tiles: pa.Table, responses: pa.Table) -> pa.Table:
        return apply_responses(
            tiles.drop_columns("chunk"),
            *zip(*map(unpack, responses.sort_by("part")["message"].to_pylist())),
        )

    def group_by_partition(df: DataFrame, partition_col: str):
        return df.repartitionById(n_tasks, partition_col).groupBy(partition_col)

    chunks = group_by_partition(
        strands.withColumn("chunk", pmod(F.hash(*strands.columns), lit(n_tasks))),
        "chunk",
    )
    message_schema = "chunk int, part int, message binary"
    responses = group_by_partition(
        chunks.applyInArrow(scatter_requests, message_schema), "part"
    ).applyInArrow(process_range, message_schema)
    schema = f"{strands.schema.toNullable().toDDL()}, open array<int>, {added}"
    return materialize_compact(
        chunks.cogroup(group_by_partition(responses, "chunk")).applyInArrow(
            gather_responses, schema
        ),
        "heads",
    )


def _range_slices(heads: np.ndarray, bounds: np.ndarray) -> list[slice]:
    return [
        slice(*endpoints)
        for endpoints in pairwise([0, *np.searchsorted(heads, bounds), len(heads)])
    ]


def _group_by_tile(
    tiles: pa.Table, suffixes: SuffixHeads, chosen: np.ndarray, values: np.ndarray
) -> pa.Array:
    return to_list_array(suffixes.row[chosen], pa.array(values[chosen]), len(tiles))


def _with_unresolved_suffixes(
    tiles: pa.Table, suffixes: SuffixHeads, is_unresolved: np.ndarray, **added: pa.Array
) -> pa.Table:
    """Add the positions of unresolved suffixes as `open`, and set `text` to null for tiles that have none."""
    positions = _group_by_tile(tiles, suffixes, is_unresolved, suffixes.position)
    text = pc.if_else(pc.greater(positions.value_lengths(), 0), tiles["text"], None)
    return pa.table(
        dict(zip(tiles.column_names, tiles.columns))
        | {"text": text, "open": positions}
        | added
    )


def _build_rank_requests(tiles: pa.Table, bounds: np.ndarray) -> Iterator[bytes]:
    heads, counts = np.unique(extract_heads(tiles).head, return_counts=True)
    return (
        pack(np.diff(heads[head_slice], prepend=0), counts[head_slice])
        for head_slice in _range_slices(heads, bounds)
    )


def _handle_rank_requests(steps: tuple, counts: tuple) -> Iterator[bytes]:
    """Yield range-local results: a unique head's rank, or the number of unique heads before a duplicated one."""
    heads, run_indices = merge_runs(steps)
    total_counts = np.zeros(len(heads), np.int64)
    for head_idx, count in zip(run_indices, counts):
        total_counts[head_idx] += count
    is_unique = total_counts == 1
    rank = start_offsets(total_counts)
    n_unique = np.cumsum(is_unique)
    sizes = [total_counts.sum(), is_unique.sum()]
    for head_idx in run_indices:
        unique_mask = is_unique[head_idx]
        yield pack(
            unique_mask,
            np.diff(rank[head_idx[unique_mask]], prepend=0),
            np.diff(n_unique[head_idx[~unique_mask]], prepend=0),
            sizes,
        )


def _apply_rank_responses(
    tiles: pa.Table,
    lone: tuple,
    ranks: tuple,
    shifts: tuple,
    sizes: tuple,
    interval: int,
) -> pa.Table:
    suffixes = extract_heads(tiles)
    is_unique = np.concatenate(lone).astype(bool)
    rank_or_shift = np.zeros(len(is_unique), np.int64)
    for mask, runs, totals in zip(
        [is_unique, ~is_unique], [ranks, shifts], np.transpose(sizes)
    ):
        rank_or_shift[mask] = np.concatenate(
            [
                np.cumsum(run) + offset
                for run, offset in zip(runs, start_offsets(totals))
            ]
        )
    head_idx = np.unique(suffixes.head, return_inverse=True)[1]
    is_unique = is_unique[head_idx]
    rank_or_shift = rank_or_shift[head_idx]
    is_sampled = is_unique & (rank_or_shift % interval == 0)
    collect_by_tile = partial(_group_by_tile, tiles, suffixes)
    resolved_cols = {
        "settled": collect_by_tile(is_sampled, suffixes.position),
        "rank": collect_by_tile(is_sampled, rank_or_shift),
    }
    return _with_unresolved_suffixes(
        tiles,
        suffixes,
        ~is_unique,
        shift=collect_by_tile(~is_unique, rank_or_shift),
        **resolved_cols,
    )


def rank_by_prefix(strands: DataFrame, per_task: int, interval: int) -> DataFrame:
    """Add suffix positions: `settled` if resolved with a `rank` divisible by `interval`, `open` if unresolved.

    The rank of an unresolved suffix is its `shift` plus its rank among all unresolved suffixes.
    """
    added_schema = "shift array<long>, settled array<int>, rank array<long>"
    return _scatter_gather(
        strands,
        per_task,
        _build_rank_requests,
        _handle_rank_requests,
        partial(_apply_rank_responses, interval=interval),
        added_schema,
    )


def _build_match_requests(tiles: pa.Table, bounds: np.ndarray) -> Iterator[bytes]:
    """Yield one request per range: its delta-encoded heads, their flags, and the nearest target on either side."""
    suffixes = extract_heads(tiles)
    heads, head_idx = np.unique(suffixes.head, return_inverse=True)
    is_probe, is_target = (
        tiles[name].to_numpy()[suffixes.row] for name in ("is_probe", "is_target")
    )
    n_targets = np.bincount(head_idx[is_target], minlength=len(heads))
    flags = np.array([0, _TARGET, _TARGET | _TWO_TARGETS], np.uint8)[
        np.minimum(n_targets, 2)
    ]
    prev_base_bit = np.where(suffixes.before == N, _AFTER_N, 1 << CODE[suffixes.before])
    np.bitwise_or.at(flags, head_idx, prev_base_bit | is_probe * np.uint8(_PROBE))
    targets = heads[n_targets > 0]
    padded_targets = np.pad(targets, 1)
    for head_slice, target_slice in zip(
        _range_slices(heads, bounds), _range_slices(targets, bounds)
    ):
        yield pack(
            np.diff(heads[head_slice], prepend=0),
            flags[head_slice],
            padded_targets[[target_slice.start, target_slice.stop + 1]],
        )


def _handle_match_requests(steps: tuple, told: tuple, beside: tuple) -> Iterator[bytes]:
    """Yield each probe head's merged flags and its longest match with a target that has a different head."""
    heads, run_indices = merge_runs(steps)
    flags = np.zeros(len(heads), np.int64)
    for head_idx, chunk_flags in zip(run_indices, told):
        flags[head_idx] |= (
            chunk_flags | (flags[head_idx] & chunk_flags & _TARGET > 0) * _TWO_TARGETS
        )
    is_target, (prev_targets, next_targets) = flags & _TARGET > 0, np.transpose(beside)
    targets = np.concatenate(
        [
            [prev_targets.max()],
            heads[is_target],
            [min(next_targets[next_targets > 0], default=0)],
        ]
    )
    target_idx = np.cumsum(is_target)
    max_lcp = np.maximum(
        common_prefix_length(heads, targets[target_idx - is_target]),
        common_prefix_length(heads, targets[target_idx + 1]),
    )
    is_probe = flags & _PROBE > 0
    flags, max_lcp = flags * is_probe, max_lcp * is_probe
    return (pack(flags[head_idx], max_lcp[head_idx]) for head_idx in run_indices)


def _apply_match_responses(tiles: pa.Table, *answers: tuple) -> pa.Table:
    suffixes = extract_heads(tiles)
    sizes = tiles["size"].to_numpy()
    head_idx = np.unique(suffixes.head, return_inverse=True)[1]
    flags, max_lcp = (
        np.concatenate(runs).astype(np.uint8)[head_idx] for runs in answers
    )
    other_target_bit = np.where(
        tiles["is_target"].to_numpy(), _TWO_TARGETS, _TARGET
    ).astype(np.uint8)[suffixes.row]
    length = np.where(flags & other_target_bit > 0, head_length(suffixes.head), max_lcp)
    is_left_maximal = np.bitwise_count(flags & _LETTERS) > 1
    length[(length == HEAD_LEN) & ~is_left_maximal & (suffixes.before != N)] = CONTINUES
    flat_lengths = np.zeros(sizes.sum(), np.uint8)
    flat_lengths[start_offsets(sizes)[suffixes.row] + suffixes.position] = length
    tile_lengths = [
        part.tobytes() for part in np.split(flat_lengths, start_offsets(sizes)[1:])
    ]
    is_unresolved = (
        is_left_maximal
        & (flags & _TARGET > 0)
        & (head_length(suffixes.head) == HEAD_LEN)
    )
    probe_lengths = pa.array(
        tile_lengths, pa.binary(), mask=~tiles["is_probe"].to_numpy()
    )
    return _with_unresolved_suffixes(
        tiles, suffixes, is_unresolved, heads=probe_lengths
    )


def match_by_prefix(strands: DataFrame, per_task: int) -> DataFrame:
    """Add `heads` to probe strands: one byte per position holding its longest match length within a head.

    If all suffixes with a matching head are preceded by the same base, the byte is `CONTINUES`: the match at the
    previous position is exactly one longer. If the preceding bases differ, they go in `open`, targets included.
    """
    return _scatter_gather(
        strands,
        per_task,
        _build_match_requests,
        _handle_match_requests,
        _apply_match_responses,
        "heads binary",
    )
