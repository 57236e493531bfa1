import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strandline.llm import packing, queries
from strandline.llm.packing import Capacity, best_fit
from strandline.llm.tokens import ID_TYPE, tokenized_pieces
from tests.llm.samples import DOCUMENTS, generate_text, same_rows


def lengths_by_sequence(placements):
    """Assert that (sequence, offset, length) rows are contiguous and return the piece lengths per sequence."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence])
        sequences[sequence].append(length)
    return list(sequences.values())


def test_packed_sequences_handles_edge_cases(spark, corpus):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    expected = []
    for doc_id, text, _ in DOCUMENTS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for piece, piece_tokens in enumerate(
            np.split(ids, range(2048, len(ids), 2048))
        ):
            expected.append(
                (
                    doc_id,
                    piece,
                    2048 * piece,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    actual = queries.packed_sequences(spark, corpus)
    assert same_rows(actual.drop("sequence_id", "offset"), expected)
    sizes = list(
        map(
            sum,
            lengths_by_sequence(
                actual.select("sequence_id", "offset", "length").collect()
            ),
        )
    )
    assert max(sizes) <= 2048 and len(sizes) <= sum(sizes) // 2048 + 2


def test_per_word_tokenization_matches_full_text_tokenization(as_documents):
    parts = [
        *"abSt.,'!1 \t\n\x0b\x1c\xa0\u0301\u2003éΣİ",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(random.Random(n).choices(parts, k=60)) for n in range(1000)]
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    pieces = sorted(
        tokenized_pieces(
            as_documents(texts), queries.default_tokenizer_file(), 2048
        ).collect()
    )
    expected = [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [np.frombuffer(piece.ids, ID_TYPE).tolist() for piece in pieces] == expected


@pytest.mark.parametrize("fit", ["norm", "dot"])
def test_best_fit_respects_all_capacity_limits(fit):
    capacity = Capacity(
        tokens=100, documents=5, attention=3000, weights=(1, 1, 1), fit=fit
    )
    lengths = np.random.default_rng(0).integers(1, capacity.longest_piece + 1, 600)
    sequences = lengths_by_sequence(zip(*best_fit(lengths, capacity), lengths))
    assert all(
        sum(seq) <= 100 and len(seq) <= 5 and np.dot(seq, seq) <= 3000
        for seq in sequences
    )
    assert len(sequences) < 1.1 * np.dot(lengths, lengths) / 3000


def test_best_fit_uses_weights_to_choose_among_feasible_sequences():
    lengths = np.array([92, 45, 45, 5])
    assert best_fit(lengths, Capacity(100, 3, weights=(1, 0, 0)))[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    assert best_fit(lengths, Capacity(100, 3, weights=(0, 1, 0)))[0].tolist() == [
        0,
        1,
        1,
        1,
    ]


def test_best_fit_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError):
        best_fit(np.array([60]), Capacity(tokens=100, attention=2500))


def test_sequences_from_multiple_pools_decode_to_original_texts(
    as_documents, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_PIECES", 10)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [f" {generate_text(n, n)}  \n" for n in range(40)]
    decoded = {}
    packed = packing.pack_pieces(
        tokenized_pieces(as_documents(texts), tokenizer_file, 256), Capacity(256)
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for row in packing.assemble_sequences(packed).collect():
        parts = np.split(np.frombuffer(row.ids, ID_TYPE), np.cumsum(row.lengths))
        decoded |= {
            doc_id: tokenizer.decode(ids[:-1].tolist())
            for doc_id, ids in zip(row.doc_ids, parts)
        }
    assert decoded == dict(enumerate(texts))


@pytest.mark.parametrize("fit", ["norm", "dot"])
def test_best_fit_matches_linear_search(fit):
    limits, weights = (128, 4, 4096), (1, 0.5, 0.25)
    lengths = np.random.default_rng(1).integers(1, 65, 300).tolist()
    residuals = []
    expected = {}

    def score_fit(remaining, demand):
        other = remaining if fit == "norm" else demand
        return sum(
            weight * a * b / limit**2
            for weight, a, b, limit in zip(weights, remaining, other, limits)
        )

    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        demand = lengths[piece], 1, lengths[piece] ** 2
        new_residuals = [
            [free - required for free, required in zip(residual, demand)]
            for residual in [*residuals, limits]
        ]
        feasible = [
            i for i, remaining in enumerate(new_residuals[:-1]) if min(remaining) >= 0
        ]
        expected[piece] = best = min(
            feasible,
            key=lambda i: score_fit(new_residuals[i], demand),
            default=len(residuals),
        )
        residuals[best : best + 1] = [new_residuals[best]]
    assert (
        dict(enumerate(best_fit(np.array(lengths), Capacity(*limits, weights, fit))[0]))
        == expected
    )


def test_short_documents_fill_sequences_to_capacity(as_documents):
    plan = queries.packing_plan(as_documents(["one two three"] * 8192))
    assert plan.selectExpr(
        "min(length)", "max(length)", "count(DISTINCT sequence_id)"
    ).first() == (4, 4, 16)
