import zlib
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from strandline.llm import queries
from strandline.llm.batches import mix64
from strandline.llm.sharding import Shard, ShardTree
from tests.llm.samples import DOCUMENTS, same_rows

KEYS = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
HETEROGENEOUS_SHARDS = [
    Shard(n, f"region {n % 3}", f"rack {n % 2}", weight=1 + n % 4, capacity=4 + n % 5)
    for n in range(12)
]


def shares(shard_ids):
    return np.bincount(shard_ids) / len(shard_ids)


@pytest.mark.parametrize("n_shards", [1, 3, 4, 15, 16, 40, 48])
def test_adding_shard_rebalances_keys_only_to_new_shard(n_shards):
    before = ShardTree.even(n_shards).place(KEYS)
    after = ShardTree.even(n_shards + 1).place(KEYS)
    assert set(after[after != before]) == {n_shards}
    assert shares(after) == pytest.approx(
        [1 / (n_shards + 1)] * (n_shards + 1), rel=0.1
    )


def test_key_distribution_is_proportional_to_shard_weights():
    assert shares(ShardTree(HETEROGENEOUS_SHARDS).place(KEYS)) == pytest.approx(
        [shard.weight / 30 for shard in HETEROGENEOUS_SHARDS], rel=0.06
    )


def test_rebalancing_is_limited_to_changed_shard_or_region():
    before = ShardTree(HETEROGENEOUS_SHARDS).place(KEYS)
    drained = ShardTree(
        [replace(HETEROGENEOUS_SHARDS[0], weight=0.3), *HETEROGENEOUS_SHARDS[1:]]
    ).place(KEYS)
    assert set(before[drained != before]) == {0}
    extended = ShardTree(
        [*HETEROGENEOUS_SHARDS, Shard(12, "region 0", "new rack")]
    ).place(KEYS)
    moved = extended != before
    assert moved.any() and ((before[moved] % 3 == 0) | (extended[moved] % 3 == 0)).all()


@pytest.mark.parametrize(
    "shards",
    [[], [Shard(0, "a", "a", 0)], [Shard(0, "a", "a", 2)], [Shard(0, "a", "a")] * 2],
)
def test_shard_tree_rejects_invalid_configuration(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_hashed_shards_writes_edge_case_rows_to_reported_slots(spark, corpus, tmp_path):
    actual = queries.hashed_shards(spark, corpus, str(tmp_path / "shards"))
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in DOCUMENTS]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert same_rows(actual.select(actual.columns[:4]), expected)
    assert actual.where("grown_shard NOT IN (shard, 40)").isEmpty()
    stored = []
    for shard in range(40):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        stored += [(doc_id, shard, slot) for slot, doc_id in enumerate(ids)]
    assert same_rows(actual.select("doc_id", "shard", "slot"), stored)
    assert len({row[:2] for row in stored}) == len({row[0] for row in stored})


def test_placement_matches_per_region_rejection_sampling():
    tree = ShardTree(HETEROGENEOUS_SHARDS)

    def sample_until_accepted(region, seed):
        arrival_time = 0
        while True:
            arrival_time = arrival_time + region.draw(seed)[0]
            node = region
            while node.children:
                node = min(node.children, key=lambda child: child.draw(seed)[0])
            if node.uniform(mix64(seed))[0] < node.shard.weight / node.shard.capacity:
                return arrival_time, node.shard.number
            seed = mix64(seed + 1)

    expected = [
        min(sample_until_accepted(region, key) for region in tree._regions)[1]
        for key in KEYS[:300, None]
    ]
    assert tree.place(KEYS[:300]).tolist() == expected
