import random

import numpy as np
import pyarrow as pa
import pytest

from strandline.llm import near_duplicates, queries
from strandline.llm.batches import iter_sorted_groups
from strandline.llm.minhash import SIGNATURE_DTYPE, MinHash
from strandline.llm.stars import star_components
from tests.llm import models
from tests.llm.samples import DOCUMENTS, replace_random_words, generate_text, same_rows


def test_near_duplicates_handles_edge_cases(spark, corpus):
    expected = models.near_duplicate_groups([row[:2] for row in DOCUMENTS], 85)
    assert same_rows(queries.near_duplicates(spark, corpus), expected)


def test_oversized_buckets_and_block_splitting_preserve_all_edges(
    as_documents, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 6)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 16)
    around_threshold = [
        replace_random_words(generate_text("template", 120), n % 5, n)
        for n in range(120)
    ]
    chain = [generate_text("chain", 150)]
    for n in range(40):
        chain.append(replace_random_words(chain[-1], 2, n))
    with_passage = [
        f"{generate_text('passage', 100)} {generate_text(n, 30)}" for n in range(60)
    ]
    numbers = [" ".join(map(str, range(length + 4))) for length in (100, 85, 72)]
    texts = around_threshold + chain + with_passage + numbers
    expected = models.near_duplicate_groups(list(enumerate(texts)), 85)
    assert [kept for *_, kept in expected[-3:]] == [True, False, True]
    assert same_rows(
        near_duplicates.near_duplicate_groups(as_documents(texts), MinHash(85)),
        expected,
    )


def test_pruning_keeps_only_unmatched_sets_that_can_reach_threshold(spark):
    hub = list(range(100))
    passage = list(range(200, 230))
    members = {
        1: (1, hub),
        2: (1, [*hub[1:], 101]),
        3: (3, hub + passage),
        4: (4, hub[2:] + passage),
        **{
            node: (node, hub[10:] + [1000 * node + n for n in range(10)])
            for node in range(5, 60)
        },
    }
    rows = [
        (node, 1, 1, 4, root, shingles) for node, (root, shingles) in members.items()
    ]
    schema = "node long, component long, hub long, n_blocks long, root long, shingles array<long>"
    candidates = near_duplicates._prune_unmatched_sets(
        spark.createDataFrame(rows, schema), MinHash(85)
    )
    assert sorted(row.node for row in candidates.collect()) == [3, 4]


def test_signatures_estimate_jaccard_similarity():
    minhash, errors = MinHash(), []
    for seed in range(200):
        texts = [
            generate_text(seed, 200),
            replace_random_words(generate_text(seed, 200), 4, seed),
        ]
        a, b = (
            np.frombuffer(minhash.signature(shingles), SIGNATURE_DTYPE)
            for shingles in minhash.shingle_sets(pa.array(texts))
        )
        left, right = map(models.shingles, texts)
        errors.append((a == b).mean() - len(left & right) / len(left | right))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.04


def test_star_components_labels_chains_hubs_and_random_graphs(spark):
    rng = random.Random(1)
    chain_nodes = rng.sample(range(200), 200)
    edges = [*zip(chain_nodes, chain_nodes[1:]), *[(999, n) for n in range(300, 400)]]
    edges += [tuple(rng.sample(range(500, 700), 2)) for _ in range(120)]
    expected = models.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert same_rows(
        star_components(spark.createDataFrame(edges * 2, "a long, b long")),
        expected.items(),
    )


def test_iter_sorted_groups_merges_across_batch_boundaries():
    batches = [
        pa.record_batch({"group": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3])
    ]
    assert [
        group["group"].to_pylist() for group in iter_sorted_groups(batches, "group")
    ] == [[1], [2, 2, 2], [3]]


def test_salting_skewed_bands_hubs_and_duplicates_preserves_all_edges(
    as_documents, salting
):
    original = generate_text("hot", 400)
    texts = (
        [original] * 20
        + [replace_random_words(original, 1, n) for n in range(20)]
        + [generate_text(n, 50) for n in range(20)]
        + [None]
    )
    expected = models.near_duplicate_groups(list(enumerate(texts)), 80)
    assert same_rows(
        near_duplicates.near_duplicate_groups(as_documents(texts)), expected
    )


def test_star_components_handles_salted_hub(spark, salting):
    edges = [(20, n) for n in range(40)] + [(50, 51)]
    expected = models.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert same_rows(
        star_components(spark.createDataFrame(edges, "a long, b long")),
        expected.items(),
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_drop_near_duplicates_keeps_one_row_per_group(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(near_duplicates, "BROADCAST_ROWS", broadcast_rows)
    first = generate_text("first", 200)
    second = generate_text("second", 200)
    expected = [
        (1, first),
        (5, second),
        (6, None),
        (7, ""),
        (None, generate_text("third", 50)),
    ]
    rows = [
        *expected,
        (1, first),
        (2, first),
        (2, first),
        (3, f"{first} more"),
        (None, second),
        (6, None),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS key", "2 AS kept"
    )
    assert same_rows(
        near_duplicates.drop_near_duplicates(documents),
        [(*row, 1, 2) for row in expected],
    )


def test_dropping_few_duplicates_does_not_shuffle_text(as_documents, capsys):
    deduplicated = near_duplicates.drop_near_duplicates(
        as_documents([generate_text(1, 50), generate_text(2, 50), generate_text(1, 50)])
    )
    deduplicated.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 1]
