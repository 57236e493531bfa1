"""Bloom filtering to drop unmatched rows before they are shuffled for a join.

A key set too large to broadcast is summarised in a blocked Bloom filter of bounded size. It has a few false
positives but no false negatives, so the subsequent join returns the same rows with or without it.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from strandline.plans.workspace import materialize, spread

BITS_PER_KEY = 16
# The filter consists of 64 KB chunks and is capped at 128 MB.
MAX_CHUNKS = 1 << 11
_WORDS_PER_CHUNK = 1 << 13
# The six hash bits at each of these offsets select a bit within one word. The higher bits select the word.
_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


def _build_bloom_chunks(hashes: DataFrame, n_chunks: int) -> DataFrame:
    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(n_chunks * _WORDS_PER_CHUNK, np.int64)
        chunk_ids = set()
        for batch in batches:
            hash_values = batch["_hash"].to_numpy()
            mask = reduce(
                np.bitwise_or, (1 << (hash_values >> shift & 63) for shift in _SHIFTS)
            )
            np.bitwise_or.at(words, hash_values >> _WORD_SHIFT & len(words) - 1, mask)
            chunk_ids.update(batch["_chunk"].unique().to_pylist())
        for chunk_id in chunk_ids:
            yield pa.record_batch(
                {
                    "_chunk": [chunk_id],
                    "_words": [words[chunk_id * _WORDS_PER_CHUNK :][:_WORDS_PER_CHUNK]],
                }
            )

    return materialize(
        spread(hashes, "_chunk").mapInArrow(set_bits, "_chunk long, _words array<long>")
    )


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str], n_keys: int
) -> DataFrame:
    """Keep rows whose keys are in `build_df`, plus false positives. `n_keys` only sizes the filter and may be an estimate."""
    if n_keys > MAX_CHUNKS * _WORDS_PER_CHUNK * 32:
        return probe_df
    n_chunks = min(
        1
        << (
            math.ceil(max(n_keys, 1) * BITS_PER_KEY / 64 / _WORDS_PER_CHUNK) - 1
        ).bit_length(),
        MAX_CHUNKS,
    )
    word_idx = f"(shiftright(_hash, {_WORD_SHIFT}) & {n_chunks * _WORDS_PER_CHUNK - 1})"

    def with_hash(df: DataFrame) -> DataFrame:
        chunk_id = expr(f"shiftright({word_idx}, {_WORDS_PER_CHUNK.bit_length() - 1})")
        return df.withColumn("_hash", xxhash64(*keys)).withColumn("_chunk", chunk_id)

    cast_keys = build_df.select(
        [col(key).cast(probe_df.schema[key].dataType) for key in keys]
    )
    chunks = _build_bloom_chunks(
        with_hash(cast_keys).select("_hash", "_chunk"), n_chunks
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in _SHIFTS
    )
    might_contain = (
        f"(({mask}) & ~_words[int({word_idx} & {_WORDS_PER_CHUNK - 1})]) = 0"
    )
    return (
        with_hash(probe_df)
        .join(broadcast(chunks), "_chunk")
        .where(might_contain)
        .select(probe_df.columns)
    )
