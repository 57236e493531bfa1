"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
import re
from collections.abc import Iterator
from functools import partial
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from strandline.kernels.arrays import expand_ranges
from strandline.llm.batches import (
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    split_words,
    text_chunks,
)
from strandline.llm.corpus import doc_id, valid_text

ID_TYPE = np.dtype("<u4")
# Maximum number of words whose token ids are cached per Python worker.
WORD_CACHE_SIZE = 500_000
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PROBE_TEXT = "It's  a\tTest,\n\n of 12 34 ( Wörter ) e.g., THIS... "


def tokenized_pieces(
    documents: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the ids into pieces of `max_tokens` plus a remainder.

    Returns doc_id, piece (0-based), start, length and ids (little-endian uint32). A null or empty text yields
    one piece containing only `end_id`. The tokenizer is broadcast, so executors do not need the file.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        (Tokenizer.from_file(tokenizer_file), _empty_word_cache())
    )
    tokenize_batches = partial(
        _tokenize_and_split, shared=shared, limit=max_tokens, end_id=end_id
    )
    return documents.select(doc_id(), valid_text()).mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [
        _pack_ids(encoding.ids)
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Encode each word. Words of only ASCII letters skip preprocessing, which would triple the encoding time."""
    tokenize = tokenizer.model.tokenize
    non_alpha_ids = iter(
        _encode(tokenizer, [word.decode() for word in words if not word.isalpha()])
    )
    return [
        (
            _pack_ids([token.id for token in tokenize(word.lower().decode())])
            if word.isalpha()
            else next(non_alpha_ids)
        )
        for word in words
    ]


def _empty_word_cache() -> list[pa.Array]:
    return [pa.array([], pa.binary()), pa.array([], pa.large_binary())]


def _encode_by_word(
    tokenizer: Tokenizer, word_cache: list, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each distinct word once and reuse its ids, which is several times faster than encoding whole texts.

    `word_cache` holds parallel arrays of words and token ids. New words are added in place until it is full.
    """
    words, (cached_words, cached_ids) = (
        split_words(texts, fold_case=False, detach_stops=True),
        word_cache,
    )
    cache_indices = np.full(len(words.distinct), -1)
    distinct_indices = pc.index_in(cached_words, words.distinct)
    cache_indices[distinct_indices.drop_null().to_numpy()] = pc.indices_nonzero(
        distinct_indices.is_valid()
    )
    new_words = words.distinct.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
    ids = pa.concat_arrays(
        [
            cached_ids,
            pa.array(_encode_words(tokenizer, new_words.to_pylist()), cached_ids.type),
        ]
    )
    word_cache[:] = (
        pa.concat_arrays([cached_words, new_words])[:WORD_CACHE_SIZE],
        ids[:WORD_CACHE_SIZE],
    )
    data, bounds = flatten_bytes(ids.take(cache_indices[words.codes]))
    return data, bounds[words.bounds]


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check on a probe text that the tokenizer ignores case and whitespace and splits letters from punctuation."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(re.search(r"^[A-Za-z]+$|[\s.,]", content) for content in added_tokens):
        return False
    return (
        _encode_by_word(tokenizer, _empty_word_cache(), pa.array([_PROBE_TEXT]))[
            0
        ].tobytes()
        == _encode(tokenizer, [_PROBE_TEXT])[0]
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, limit: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Each task has one core. The broadcast value, including its word cache, persists for the worker's lifetime.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, word_cache = shared.value
    use_word_encoding = _supports_word_encoding(tokenizer)
    for chunk in text_chunks(batches):
        if use_word_encoding:
            data, bounds = _encode_by_word(tokenizer, word_cache, chunk["text"])
        else:
            data, bounds = flatten_bytes(
                pa.array(_encode(tokenizer, chunk["text"].to_pylist()))
            )
        bounds = bounds // ID_TYPE.itemsize
        ids = np.insert(data.view(ID_TYPE), bounds[1:], end_id)
        token_counts = np.diff(bounds) + 1
        n_pieces = -(-token_counts // limit)
        doc_indices = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_no = expand_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(token_counts[doc_indices] - piece_no * limit, limit)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_no.astype(np.int32),
                "start": piece_no * limit,
                "length": lengths,
                "ids": binary_array(ids, sizes_to_bounds(lengths)),
            }
        )
