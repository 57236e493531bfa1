"""Language identification that models a document as a mixture of languages.

A text is split into short segments, each assumed to be monolingual. A segment's likelihood under a
language is that of its hashed byte n-grams. Expectation-maximisation (EM) estimates the document's
mixture weights, and a language is added only if its log-likelihood gain exceeds a complexity penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from strandline.kernels.arrays import to_list_array, expand_ranges, start_offsets
from strandline.llm.batches import SPACE, normalise_bytes, text_chunks
from strandline.llm.corpus import doc_id, valid_text

UNDETERMINED = "und"
# The model has one row of 2^HASH_BUCKET_BITS floats per language, which bounds its broadcast size.
HASH_BUCKET_BITS = 17
MAX_LANGUAGES = 512
NGRAM_BYTES = 4
SEGMENT_BYTES = 32
EM_STEPS = 15
_POOLED_SHARE = 0.01
_MIN_LOG_RATIO = -30
_SCHEMA = "doc_id long, lang_pred string, score double, mixture array<struct<lang string, share double>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """The trained languages, most frequent first, and their log probabilities per n-gram hash bucket."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "LanguageProfiles":
        """Fit the profiles from the n-gram counts of all documents with a non-null `lang`."""
        labelled = documents.where("lang IS NOT NULL").select(
            col("lang").cast("string"), valid_text()
        )
        doc_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
        languages = [row.lang for row in doc_counts.take(MAX_LANGUAGES + 1)]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
        partial_counts = labelled.mapInArrow(
            partial(_count_ngrams, languages=languages), "cell long, n long"
        )
        bucket_counts = (
            partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros((len(languages), 1 << HASH_BUCKET_BITS))
        counts.ravel()[bucket_counts["cell"].to_numpy()] = bucket_counts["n"].to_numpy()
        # Smooth towards the pooled distribution so an n-gram unseen in training is equally likely in every language.
        pooled_counts = counts.sum(axis=0) + 1
        frequencies = counts / counts.sum(axis=1, keepdims=True).clip(1)
        smoothed = (
            1 - _POOLED_SHARE
        ) * frequencies + _POOLED_SHARE * pooled_counts / pooled_counts.sum()
        return cls(languages, np.log(smoothed).astype(np.float32))

    def identify(self, documents: DataFrame, penalty: float = 8.0) -> DataFrame:
        """Return each document's doc_id, lang_pred, score and mixture of (lang, share), by descending share.

        Each language in a mixture costs `penalty` * ln(1 + segments). The score is the expected fraction
        of the text that is in `lang_pred`. Ties go to the language with more training documents. A
        text with no letters, or any text if the model has no languages, is labelled "und" with score 0.
        """
        is_identifiable = col("text").rlike(r"\p{L}") & lit(bool(self.languages))
        table = documents.sparkSession.sparkContext.broadcast(self.log_probabilities)
        identify = partial(
            _identify_partition, languages=self.languages, table=table, penalty=penalty
        )
        return documents.select(
            doc_id(), valid_text(when(is_identifiable, col("text")))
        ).mapInArrow(identify, _SCHEMA)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the n-gram ending at each byte (left-padded with spaces) and the text bounds."""
    data, bounds = normalise_bytes(texts)
    ngrams, shifted = data.astype(np.uint32), data
    for _ in range(1, NGRAM_BYTES):
        shifted = np.roll(shifted, 1)
        shifted[bounds[bounds < len(data)]] = SPACE
        ngrams = ngrams << 8 | shifted
    return (ngrams * 0x9E3779B1 >> (32 - HASH_BUCKET_BITS)).astype(np.int64), bounds


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(languages) << HASH_BUCKET_BITS, np.int64)
    for chunk in text_chunks(batches):
        buckets, bounds = _hash_ngrams(chunk["text"])
        lang_idx = pc.index_in(
            chunk["lang"], pa.array(languages, chunk["lang"].type)
        ).to_numpy()
        np.add.at(
            counts,
            buckets + np.repeat(lang_idx << HASH_BUCKET_BITS, np.diff(bounds)),
            1,
        )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def _em_step(
    likelihoods: np.ndarray, n_segments: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one EM step, returning the updated mixture weights and each segment's likelihood under `weights`."""
    joint = likelihoods * np.repeat(weights, n_segments, axis=1)
    marginal = joint.sum(axis=0)
    return (
        np.add.reduceat(joint / marginal, start_offsets(n_segments), axis=1)
        / n_segments,
        marginal,
    )


def _fit_mixture_weights(
    likelihoods: np.ndarray, n_segments: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's maximum-likelihood weights over its allowed languages, and its log-likelihood."""
    n_allowed = allowed.sum(axis=0)
    weights = allowed / n_allowed
    for _ in range(EM_STEPS if n_allowed.max() > 1 else 1):
        weights, marginal = _em_step(likelihoods, n_segments, weights)
    return weights, np.add.reduceat(np.log(marginal), start_offsets(n_segments))


def select_mixtures(
    likelihoods: np.ndarray, n_segments: np.ndarray, penalty: float
) -> np.ndarray:
    """Return (language, text) mixture weights from (language, segment) likelihoods and per-text segment counts.

    Languages are added in descending order of their weight in an unconstrained fit. That fit also bounds the
    log-likelihood of any subset, so the search stops for a text once no further gain can exceed the penalty.
    """
    unconstrained_weights, upper_bound = _fit_mixture_weights(
        likelihoods, n_segments, np.ones((len(likelihoods), len(n_segments)))
    )
    ranks = np.argsort(
        np.argsort(-unconstrained_weights, axis=0, kind="stable"), axis=0
    )
    best_weights = np.zeros_like(unconstrained_weights)
    best_score = np.full(len(n_segments), -np.inf)
    for n_languages in range(1, len(likelihoods) + 1):
        cost = n_languages * penalty * np.log1p(n_segments)
        active = upper_bound - cost > best_score
        if not active.any():
            break
        active_likelihoods = likelihoods.compress(np.repeat(active, n_segments), axis=1)
        weights, log_likelihood = _fit_mixture_weights(
            active_likelihoods, n_segments[active], ranks[:, active] < n_languages
        )
        score = log_likelihood - cost[active]
        best_weights[:, active] = np.where(
            score > best_score[active], weights, best_weights[:, active]
        )
        best_score[active] = np.maximum(score, best_score[active])
    return best_weights


def _segment_likelihoods(
    texts: pa.Array, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (language, segment) likelihoods relative to each segment's maximum, and per-text segment counts."""
    buckets, bounds = _hash_ngrams(texts)
    n_segments = np.maximum(np.diff(bounds) // SEGMENT_BYTES, 1)
    starts = (
        np.repeat(bounds[:-1], n_segments)
        + expand_ranges(np.zeros_like(n_segments), n_segments) * SEGMENT_BYTES
    )
    # Divide by NGRAM_BYTES because overlapping n-grams count each byte several times.
    log_likelihoods = (
        np.array([np.add.reduceat(row[buckets], starts) for row in table], float)
        / NGRAM_BYTES
    )
    return (
        np.exp(
            np.maximum(log_likelihoods - log_likelihoods.max(axis=0), _MIN_LOG_RATIO)
        ),
        n_segments,
    )


def _identify_partition(
    batches: Iterator[pa.RecordBatch],
    languages: list[str],
    table: Broadcast,
    penalty: float,
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([UNDETERMINED, *languages])
    for chunk in text_chunks(batches):
        has_text = pc.binary_length(chunk["text"]).to_numpy() > 0
        weights, scores = np.zeros((2, len(labels), len(chunk)))
        if has_text.any():
            likelihoods, n_segments = _segment_likelihoods(
                chunk["text"].filter(has_text), table.value
            )
            weights[1:, has_text] = best_weights = select_mixtures(
                likelihoods, n_segments, penalty
            )
            scores[1:, has_text], _ = _em_step(
                likelihoods, n_segments, best_weights * n_segments + 1 / len(languages)
            )
        predicted_idx = weights.argmax(axis=0)
        lang_idx, row_idx = np.nonzero(weights)
        order = np.lexsort((-weights[lang_idx, row_idx], row_idx))
        lang_idx = lang_idx[order]
        row_idx = row_idx[order]
        components = pa.StructArray.from_arrays(
            [labels.take(lang_idx), weights[lang_idx, row_idx]], ["lang", "share"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels.take(predicted_idx),
                "score": scores[predicted_idx, np.arange(len(chunk))].clip(0, 1),
                "mixture": to_list_array(row_idx, components, len(chunk)),
            }
        )
