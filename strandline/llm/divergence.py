"""Term frequency divergence between the sources of each language.

Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. Each language's vocabulary
is filtered by a minimum document frequency. A *share* is a term's smoothed relative frequency in parts per
billion, floored and incremented by one, so all calculations use integer arithmetic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from strandline.functions.compare import arrow_function
from strandline.llm.batches import (
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    marked_runs,
    run_starts,
    slice_by_weight,
)
from strandline.llm.corpus import text_bytes, text_or_empty
from strandline.llm.count_bitmaps import WORD_BITS, panel_distances
from strandline.plans.ordering import number_rows
from strandline.plans.workspace import (
    materialize_lookup,
    materialize_table,
    prevent_broadcast,
    spread,
)

SCALE = 10**9
GROUP_KEY = ["lang", "source"]
# Term counts are pre-aggregated over chunks of this many text bytes before the shuffle.
COUNT_CHUNK_BYTES = 1 << 24

_CASE_FOLD_TABLE = bytes(
    code if code > 127 else ord(chr(code).lower()) * chr(code).isalpha()
    for code in range(256)
)
_PARTIAL_COUNTS_SCHEMA = "lang string, term binary, n_documents long, sources array<string>, counts array<int>"


def _count_terms(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per language and term, with its document frequency and per-source counts."""
    chunk = chunk.sort_by([(name, "ascending") for name in GROUP_KEY])
    lang_ids, source_ids = (
        chunk[name].dictionary_encode().indices.to_numpy() for name in GROUP_KEY
    )
    data, bounds = flatten_bytes(chunk["text"])
    data = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    starts, inclusive_ends = marked_runs(data != 0, bounds)
    terms = binary_array(
        data[data != 0], sizes_to_bounds(inclusive_ends + 1 - starts)
    ).dictionary_encode()
    token_docs = np.repeat(
        np.arange(len(chunk)), np.diff(np.searchsorted(starts, bounds))
    )
    term_doc_keys = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32 | token_docs
    )
    term_ids = (term_doc_keys >> 32).astype(np.int32)
    doc_idx = term_doc_keys.astype(np.int32)

    is_new_term = run_starts(term_ids) | run_starts(lang_ids[doc_idx])
    term_starts = np.flatnonzero(is_new_term)
    source_starts = np.flatnonzero(is_new_term | run_starts(source_ids[doc_idx]))
    offsets = np.append(
        np.flatnonzero(is_new_term[source_starts]), len(source_starts)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "lang": chunk["lang"].take(doc_idx[term_starts]),
            "term": terms.dictionary.take(term_ids[term_starts]),
            "n_documents": np.add.reduceat(
                run_starts(term_doc_keys), term_starts, dtype=np.int64
            ),
            "sources": pa.ListArray.from_arrays(
                offsets, chunk["source"].take(doc_idx[source_starts])
            ),
            "counts": pa.ListArray.from_arrays(
                offsets,
                np.diff(source_starts, append=len(term_doc_keys)).astype(np.int32),
            ),
        }
    )


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(
            _count_terms,
            slice_by_weight(
                batch, pc.binary_length(batch["text"]).to_numpy(), COUNT_CHUNK_BYTES
            ),
        )
        pa.default_memory_pool().release_unused()


def _rank_within_groups(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*GROUP_KEY).orderBy(desc("value"), "item")
        ),
    )


@dataclass(frozen=True)
class TermCounts:
    """Per-source counts of the terms in each language's vocabulary."""

    counts: DataFrame
    """(lang, source, term, term_id, count, lang_count) where count > 0. Term IDs start at 0 in each language."""
    groups: DataFrame
    """(lang, source, source_no, total, lang_total, n_terms) for every source of a language, even one without terms."""
    smoothing: int

    @classmethod
    def of(
        cls, documents: DataFrame, min_documents: int = 30, smoothing: int = 5
    ) -> "TermCounts":
        """Count terms over the full text of all documents in a single scan.

        A null text, lang or source is treated as empty, and duplicate rows count as separate documents. Other
        columns are ignored, and empty input produces no rows. Regardless of term or source skew, each term of
        a language is shuffled as at most one row per `COUNT_CHUNK_BYTES` chunk of text.
        """
        if smoothing < 1:
            raise ValueError("smoothing must be positive")
        texts = documents.select(
            *[text_or_empty(name).alias(name) for name in GROUP_KEY], text_bytes()
        )
        counts = materialize_table(
            texts.mapInArrow(_partial_counts, _PARTIAL_COUNTS_SCHEMA)
            .withColumn(
                "n_documents",
                F.sum("n_documents").over(Window.partitionBy("term", "lang")),
            )
            .where(col("n_documents") >= min_documents)
            .selectExpr(
                "lang", "term", "inline(arrays_zip(sources, counts)) AS (source, count)"
            )
            .groupBy(*GROUP_KEY, "term")
            .agg(F.sum("count").alias("count")),
            "term-counts",
        )
        terms = materialize_table(
            counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count")),
            "terms",
        )
        lang_totals = terms.groupBy("lang").agg(
            F.sum("lang_count").alias("lang_total"), count("*").alias("n_terms")
        )
        groups = (
            texts.selectExpr(*GROUP_KEY, "0L AS count")
            .union(counts.select(*GROUP_KEY, "count"))
            .groupBy(*GROUP_KEY)
            .agg(F.sum("count").alias("total"))
            .join(lang_totals, "lang", "left")
            .fillna(0, ["lang_total", "n_terms"])
            .withColumn(
                "source_no",
                row_number().over(Window.partitionBy("lang").orderBy("source")) - 1,
            )
        )
        indexed_terms = prevent_broadcast(
            number_rows(terms, ["lang"], ["term"], "term_id")
        )
        return cls(
            counts.join(indexed_terms, ["lang", "term"]),
            materialize_lookup(groups),
            smoothing,
        )

    def _share(self, count_expr: str, total_expr: str) -> Column:
        numerator = f"CAST({count_expr} + {self.smoothing} AS decimal(20)) * {SCALE}"
        return expr(
            f"1 + {numerator} DIV nullif({total_expr} + {self.smoothing} * n_terms, 0)"
        )

    def typical_terms(self, top: int = 50) -> DataFrame:
        """Select each source's `top` terms, ranked by how much their share exceeds the language-wide share.

        Returns lang, source, item, value and rank. Ties are broken by term in byte order.
        """
        share_diff = self._share("count", "total") - self._share(
            "lang_count", "lang_total"
        )
        scored = self.counts.join(self.groups, GROUP_KEY).withColumns(
            {"item": expr("string(term)"), "value": share_diff}
        )
        return _rank_within_groups(
            scored.select(*GROUP_KEY, "item", "value").where("value > 0")
        ).where(col("rank") <= top)

    def bitmaps(self, terms_per_block: int) -> DataFrame:
        """Build a term bitmap for each distinct count, per source and `block` of term IDs.

        Only the non-zero `words` of each bitmap are stored. Every source has a row for every block of its
        language, and a language without terms has one block.
        """
        bitmap_words = (
            self.counts.selectExpr(
                "*",
                f"term_id DIV {terms_per_block} AS block",
                f"int(term_id % {terms_per_block}) AS bit",
            )
            .groupBy(*GROUP_KEY, "block", "count", expr(f"bit DIV {WORD_BITS} AS word"))
            .agg(expr(f"bit_or(shiftleft(1L, bit % {WORD_BITS})) AS bits"))
        )
        word_struct = struct(
            "count", self._share("count", "total").alias("share"), "word", "bits"
        )
        return (
            self.groups.withColumn(
                "block",
                expr(
                    f"explode(sequence(0, greatest(n_terms - 1, 0) DIV {terms_per_block}))"
                ),
            )
            .join(prevent_broadcast(bitmap_words), [*GROUP_KEY, "block"], "left")
            .withColumn("zero_share", zeroifnull(self._share("0", "total")))
            .groupBy(*GROUP_KEY, "block", "source_no", "zero_share", "n_terms")
            .agg(
                sort_array(
                    collect_list(when(col("bits").isNotNull(), word_struct))
                ).alias("words")
            )
        )

    def source_distances(
        self, terms_per_block: int = 512, sources_per_panel: int = 32
    ) -> DataFrame:
        """Compute the L1 distance between the term shares of every pair of sources within a language.

        Returns lang, source, item (the other source), value and rank. Ties are broken by item in byte order.
        Each tile compares two panels of sources over one block of terms; panel and block sizes do not affect results.
        """
        block_key = ["lang", "block", "size"]
        panels = (
            self.bitmaps(terms_per_block)
            .withColumn(
                "size",
                expr(f"least(n_terms - block * {terms_per_block}, {terms_per_block})"),
            )
            .groupBy(*block_key, expr(f"source_no DIV {sources_per_panel} AS panel"))
            .agg(
                expr(
                    "sort_array(collect_list(struct(source, zero_share, words))) AS own"
                )
            )
        )
        panels = materialize_table(panels, "count-bitmaps")
        tiles = panels.join(
            prevent_broadcast(panels.toDF(*block_key, "other_panel", "others")),
            block_key,
        ).where("panel <= other_panel")
        distance_udf = arrow_function(
            panel_distances, "array<struct<source: string, other: string, value: long>>"
        )
        return _rank_within_groups(
            spread(tiles, *block_key, "panel", "other_panel")
            .withColumn(
                "pairs",
                distance_udf("own", "others", "size", expr("panel = other_panel")),
            )
            .selectExpr("lang", "inline(pairs)")
            .groupBy(*GROUP_KEY, "other")
            .agg(F.sum("value").alias("value"))
            .selectExpr(
                "lang",
                "stack(2, source, other, other, source) AS (source, item)",
                "value",
            )
        )
