"""Detect and remove documents that contain an exact or approximate match of a benchmark item.

Matching ignores case, ASCII punctuation and differences in whitespace. Edit distance is measured in
UTF-8 bytes of the normalised text.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from strandline.llm.batches import normalise_bytes, text_chunks
from strandline.llm.corpus import doc_id, row_key, text_or_empty, valid_text
from strandline.llm.edit_search import WORD_BITS, PatternIndex, whole_word_hits
from strandline.plans.workspace import broadcast_if_small, new_temp_path

# Items are broadcast in blocks of about this many bytes; each block requires one scan of the corpus.
# The index that each task builds is about seven times the size of the block.
ITEM_BLOCK_BYTES = 40 << 20
_MATCHES_SCHEMA = "key binary, item_id long, distance long"


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for approximate matching of benchmark items.

    An item with n pieces of `piece_bytes` matches with up to n - 1 edits, by default just under 10% of its
    length. Items shorter than two pieces require an exact whole-word match, and items without words never
    match. Set `min_bytes` to exclude items that match by chance, such as "yes"; `skipped_items` lists them.
    """

    piece_bytes: int = 10
    min_bytes: int = 0

    def __post_init__(self):
        if not 0 < self.piece_bytes <= WORD_BITS:
            raise ValueError(f"a piece must have 1 to {WORD_BITS} bytes")

    def searches(self) -> Column:
        """Return whether an item's `text` is searchable: it contains a word and is at least `min_bytes` long."""
        text = text_or_empty()
        return text.rlike(r"[0-9A-Za-z[^\x00-\x7F]]") & (
            octet_length(text) >= self.min_bytes
        )


def skipped_items(
    items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return the benchmark items that are excluded from the search."""
    return items.where(~tolerance.searches())


def find_contamination(
    documents: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Match documents against benchmark items (item_id, text).

    Returns one row per document: doc_id, contaminated, and matches as an array of (item_id, distance).
    """
    item_matches = _find_item_matches(documents, items, tolerance)
    matches_by_doc = item_matches.groupBy("key").agg(
        sort_array(collect_set(struct("item_id", "distance"))).alias("found")
    )
    return (
        documents.select(doc_id(), row_key(documents).alias("key"))
        .join(broadcast_if_small(matches_by_doc, item_matches.count()), "key", "left")
        .selectExpr(
            "doc_id",
            "found IS NOT NULL AS contaminated",
            "coalesce(found, array()) AS matches",
        )
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return the documents that contain no benchmark item."""
    item_matches = _find_item_matches(documents, items, tolerance)
    contaminated_keys = broadcast_if_small(
        item_matches.select("key").distinct(), item_matches.count()
    )
    return documents.join(
        contaminated_keys, row_key(documents) == contaminated_keys["key"], "left_anti"
    )


def _find_item_matches(
    documents: DataFrame, items: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(row_key(documents).alias("key"), valid_text())
    items = items.where(tolerance.searches()).select(
        col("item_id").cast("long"), valid_text()
    )
    n_blocks = (
        items.agg(zeroifnull(F.sum(octet_length("text") + 8))).first()[0]
        // ITEM_BLOCK_BYTES
        + 1
    )
    matches_path = new_temp_path(spark, "leaks")
    for block in range(n_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).distinct()
        broadcast_items = spark.sparkContext.broadcast(block_items.toArrow())
        search = partial(_search_batches, items=broadcast_items, tolerance=tolerance)
        texts.mapInArrow(search, _MATCHES_SCHEMA).write.mode("append").parquet(
            matches_path
        )
        broadcast_items.unpersist()
    return spark.read.schema(_MATCHES_SCHEMA).parquet(matches_path)


def _search_batches(
    batches: Iterator[pa.RecordBatch], items: Broadcast, tolerance: MatchTolerance
) -> Iterator[pa.RecordBatch]:
    data, bounds = normalise_bytes(items.value["text"].combine_chunks())
    item_ids = items.value["item_id"].combine_chunks()
    patterns = []
    long_items = []
    short_items = defaultdict(list)
    for item_index, (start, end) in enumerate(pairwise(bounds)):
        if end - start > 2 * tolerance.piece_bytes:
            patterns.append(data[start : end - 1].tobytes())
            long_items.append(item_index)
        else:
            short_items[data[start:end].tobytes()].append(item_index)
    index = PatternIndex(patterns, tolerance.piece_bytes) if patterns else None

    def find_matches(*texts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        for row, pattern_no, distance in index.search(*texts) if index else []:
            yield row, long_items[pattern_no], distance
        for row, phrase in whole_word_hits(list(short_items), *texts):
            yield from ((row, item_index, 0) for item_index in short_items[phrase])

    for chunk in text_chunks(batches):
        if matches := list(find_matches(*normalise_bytes(chunk["text"]))):
            rows, item_indices, distances = map(list, zip(*matches))
            columns = [chunk["key"].take(rows), item_ids.take(item_indices), distances]
            yield pa.record_batch(columns, ["key", "item_id", "distance"])
