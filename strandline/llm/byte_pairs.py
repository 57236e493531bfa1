"""Byte-level BPE encoding and decoding, using a file of token ranks."""

import base64
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from strandline.llm.batches import CHUNK_BYTES, text_chunks, slice_by_weight
from strandline.llm.corpus import doc_id, valid_text
from strandline.llm.pair_merging import PairMerger

# The pre-tokenisation that public byte-level vocabularies assume: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """A BPE vocabulary in which each token's rank is also its id. There are no special tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([code]) not in ranks for code in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if len(set(ranks.values())) < len(ranks) or min(ranks.values()) < 0:
            raise ValueError("ranks must be distinct and not negative")
        self._splitter = regex.compile(pattern)
        if self._splitter.groups:
            raise ValueError("the split pattern must not capture groups")
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        self._merger = PairMerger(ranks)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one Base64 token and its rank per line. Executors do not need access to the file."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids.

        Each match of the split pattern becomes one token if it is in the vocabulary; otherwise BPE merges
        are applied to its bytes. Pieces are deduplicated so that each is merged only once.
        """
        pieces_per_text = pa.array(
            [self._splitter.findall(text) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )
        pieces = pieces_per_text.values.cast(pa.binary()).dictionary_encode()
        vocab_ids = pc.index_in(pieces.dictionary, self._tokens)
        single_token_ids = pa.ListArray.from_arrays(
            np.arange(len(vocab_ids) - vocab_ids.null_count + 1), vocab_ids.drop_null()
        )
        encodings = pa.concat_arrays(
            [
                single_token_ids,
                self._merger.merge(pieces.dictionary.filter(vocab_ids.is_null())),
            ]
        )
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        encoding_indices = (
            np.where(
                in_vocab,
                np.cumsum(in_vocab),
                len(single_token_ids) + np.cumsum(~in_vocab),
            )
            - 1
        )
        ids = encodings.take(encoding_indices[pieces.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids.offsets.take(pieces_per_text.offsets), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), tokens),
            b"",
        )


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise documents without a shuffle, returning (doc_id, ids) for every row.

    Null or empty text yields no ids, and invalid UTF-8 is replaced before encoding. Ties between pairs go
    to the leftmost. Runtime is linear in the text length, even for a single very long word. Duplicate rows
    and null doc_ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    encode = partial(
        _encode, shared=documents.sparkSession.sparkContext.broadcast(vocabulary)
    )
    return documents.select(doc_id(), valid_text()).mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each (doc_id, ids) row, returning (doc_id, ids, decoded).

    `decoded` is binary because a token sequence may end mid-character. A null list is treated as empty.
    A list containing a null or unknown id decodes to null.
    """
    decode = partial(
        _decode, shared=encoded.sparkSession.sparkContext.broadcast(vocabulary)
    )
    ids = coalesce(col("ids").try_cast("array<int>"), array()).alias("ids")
    return encoded.select(doc_id(), ids).mapInArrow(
        decode, "doc_id long, ids array<int>, decoded binary"
    )


def _encode(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "ids": shared.value.encode(chunk["text"])}
        )


def _decode(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_weight(
            batch, batch["ids"].value_lengths().to_numpy(), CHUNK_BYTES
        ):
            yield chunk.append_column("decoded", shared.value.decode(chunk["ids"]))
        pa.default_memory_pool().release_unused()
