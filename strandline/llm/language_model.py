"""Train a recurrent language model on a corpus and use it to score full documents.

Tokens are words with A to Z lowercased, identified by 64-bit hashes, plus one end-of-text token per text.
The network predicts the most frequent words and maps all others to a single unknown token, whose
probability is distributed in proportion to their add-one smoothed counts. Every word therefore has a
probability, regardless of vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from strandline.llm.batches import sizes_to_bounds, split_words, text_chunks
from strandline.llm.corpus import doc_id, text_bytes
from strandline.llm.gru import END_TOKEN, Adam, GRUNetwork
from strandline.plans.workspace import materialize_table, prevent_broadcast

_UNKNOWN_TOKEN = END_TOKEN + 1
_END_HASH = 0
# Documents are hashed into 64 buckets; weights are averaged across tasks after each of these bucket ranges.
_TRAINING_ROUND_BOUNDS = (0, 4, 16, 64)
_AVERAGING_TASKS = 16
# The batch size grows during training: many cheap updates first, then fewer, lower-variance ones.
_MIN_LANES = 8
_MAX_LANES = 512
_TOKENS_PER_LANE = 4096
_WEIGHTS_SCHEMA = "n_tokens long, weights binary"


@dataclass(frozen=True)
class ModelOptions:
    hidden: int = 16
    network_words: int = 2048
    classes: int = 32
    # Truncation length, in tokens, for backpropagation through time.
    window: int = 16
    learning_rate: float = 0.01
    epochs: int = 1
    # Maximum number of word counts to broadcast. Counts of rarer words are looked up with a join.
    broadcast_words: int = 1 << 19


@dataclass(frozen=True)
class _Vocabulary:
    """Vocabulary shared with tasks. `frequent` broadcasts an index of word hashes with their counts and token IDs."""

    frequent: Broadcast
    token_counts: np.ndarray
    options: ModelOptions

    def network(self, weights: np.ndarray | None) -> GRUNetwork:
        return GRUNetwork(
            self.token_counts, self.options.hidden, self.options.classes, weights
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each token's hash, count (0 unless frequent) and token ID, followed by the text boundaries."""
        unique_hashes, codes, bounds = _tokenize(texts)
        hash_index, counts, token_ids = self.frequent.value
        idx = hash_index.get_indexer(unique_hashes)
        found = idx >= 0
        return (
            unique_hashes[codes],
            (counts[idx] * found)[codes],
            np.where(found, token_ids[idx], _UNKNOWN_TOKEN)[codes],
            bounds,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    `n_tokens` and `n_distinct` are the total and distinct training token counts. `rare_counts` holds the
    word counts that are not broadcast.
    """

    n_tokens: int
    n_distinct: int
    rare_counts: DataFrame
    vocabulary: _Vocabulary
    weights: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, options: ModelOptions = ModelOptions()
    ) -> "LanguageModel":
        """Compute word counts and train the network on every token of every document.

        Tasks train in parallel and their weights are averaged, so the network, unlike the counts,
        depends slightly on how the documents are partitioned.
        """
        texts = documents.select(text_bytes())
        counts = (
            texts.mapInArrow(_count_words, "word long, n long")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        counts = materialize_table(counts, "word-counts").withColumn(
            "band", floor(8 * log2("n"))
        )
        bands = (
            counts.groupBy("band")
            .agg(count("*").alias("words"), F.sum("n").alias("tokens"))
            .collect()
        )
        n_tokens, n_distinct, max_rare_band = 0, 0, -1
        for row in sorted(bands, reverse=True):
            n_tokens = n_tokens + row.tokens
            n_distinct = n_distinct + row.words
            if n_distinct > options.broadcast_words:
                max_rare_band = max(max_rare_band, row.band)
        is_frequent = (col("band") > max_rare_band) | (col("word") == _END_HASH)
        vocabulary = _build_vocabulary(
            counts.where(is_frequent), n_tokens + n_distinct + 1, options
        )
        rare_counts = counts.where(~is_frequent).drop("band")
        return cls(
            n_tokens, n_distinct, rare_counts, vocabulary, _train(texts, vocabulary)
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known and the log10 probabilities of the full text for each document.

        `score` comes from this model and `base_score` from the add-one smoothed unigram model. An empty or
        null text has only the end-of-text token. All unseen words are treated as the same unknown word.
        """
        schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
        score_fn = partial(
            _score_partition, vocabulary=self.vocabulary, weights=self.weights
        )
        scored = documents.select(doc_id(), text_bytes()).mapInArrow(score_fn, schema)
        scored = materialize_table(
            scored.withColumn("row", monotonically_increasing_id()), "scores"
        )
        rare_corrections = (
            scored.select("row", explode("rare").alias("word"))
            .join(prevent_broadcast(self.rare_counts), "word")
            .groupBy("row")
            .agg(count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("gain"))
        )
        log_normalizer = col("n_tokens") * float(
            np.log10(self.n_tokens + self.n_distinct + 1)
        )
        return scored.join(prevent_broadcast(rare_corrections), "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
            (col("base_score") + zeroifnull("gain") - log_normalizer).alias(
                "base_score"
            ),
            (col("score") + zeroifnull("gain")).alias("score"),
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique token hashes, each token's index into them, and the text boundaries."""
    words = split_words(texts, fold_case=True)
    unique_hashes = np.append(words.hashes().view(np.int64), _END_HASH)
    codes = np.insert(words.codes, words.bounds[1:], len(unique_hashes) - 1)
    return unique_hashes, codes, words.bounds + np.arange(len(words.bounds))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokenized = (_tokenize(chunk["text"]) for chunk in text_chunks([batch]))
        chunk_counts = [
            pa.table({"word": unique_hashes, "n": np.bincount(codes)})
            for unique_hashes, codes, _ in tokenized
        ]
        batch_counts = (
            pa.concat_tables(chunk_counts)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from batch_counts.rename_columns({"n_sum": "n"}).select(
            ["word", "n"]
        ).to_batches()


def _build_vocabulary(
    frequent_counts: DataFrame, smoothed_total: int, options: ModelOptions
) -> _Vocabulary:
    table = frequent_counts.select("word", "n").toArrow()
    # Always include the end-of-text token, even for an empty corpus.
    hashes, first_idx = np.unique(
        np.append(table["word"].to_numpy(), _END_HASH), return_index=True
    )
    counts = np.append(table["n"].to_numpy(), 0)[first_idx]
    by_count = np.argsort(-counts, kind="stable")
    top_word_idx = by_count[hashes[by_count] != _END_HASH][: options.network_words]
    token_ids = np.where(hashes == _END_HASH, END_TOKEN, _UNKNOWN_TOKEN).astype(
        np.int32
    )
    token_ids[top_word_idx] = _UNKNOWN_TOKEN + 1 + np.arange(len(top_word_idx))
    token_counts = np.bincount(
        token_ids, (counts + 1) * (token_ids != _UNKNOWN_TOKEN), _UNKNOWN_TOKEN + 1
    )
    token_counts[_UNKNOWN_TOKEN] = max(smoothed_total - token_counts.sum(), 1)
    broadcast_lookup = frequent_counts.sparkSession.sparkContext.broadcast(
        (pd.Index(hashes), counts, token_ids)
    )
    return _Vocabulary(broadcast_lookup, token_counts, options)


def _train(texts: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    weights = vocabulary.network(None).weights
    n_seen = 0
    bucket = pmod(xxhash64("text"), lit(_TRAINING_ROUND_BOUNDS[-1]))
    for low, high in list(pairwise(_TRAINING_ROUND_BOUNDS)) * vocabulary.options.epochs:
        train_fn = partial(
            _train_partition, vocabulary=vocabulary, weights=weights, n_seen=n_seen
        )
        partition_weights = texts.where(bucket.between(low, high - 1)).mapInArrow(
            train_fn, _WEIGHTS_SCHEMA
        )
        partial_means = (
            partition_weights.repartition(_AVERAGING_TASKS)
            .mapInArrow(_average_weights, _WEIGHTS_SCHEMA)
            .toArrow()
        )
        for mean in _average_weights(partial_means.to_batches()):
            weights = np.frombuffer(mean["weights"][0].as_py(), np.float32)
            n_seen += mean["n_tokens"][0].as_py()
    return weights


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    vocabulary: _Vocabulary,
    weights: np.ndarray,
    n_seen: int,
) -> Iterator[pa.RecordBatch]:
    network, n_tokens = vocabulary.network(weights), 0
    optimizer = Adam(network.weights, vocabulary.options.learning_rate)
    for chunk in text_chunks(batches):
        _, _, token_ids, _ = vocabulary.encode(chunk["text"])
        n_tokens += len(token_ids)
        batch_size = min(
            max((n_seen + n_tokens) // _TOKENS_PER_LANE, _MIN_LANES), _MAX_LANES
        )
        network.learn(token_ids, optimizer, batch_size, vocabulary.options.window)
    if n_tokens:
        yield pa.record_batch(
            {"n_tokens": [n_tokens], "weights": [network.weights.tobytes()]}
        )


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the model weights, weighted by training token count. Yields nothing for empty input."""
    n_tokens, weighted_sum = 0, 0.0
    for batch in batches:
        for n, weights in zip(batch["n_tokens"].to_pylist(), batch["weights"]):
            n_tokens += n
            weighted_sum += n * np.frombuffer(weights.as_py(), np.float32).astype(float)
    if n_tokens:
        yield pa.record_batch(
            {
                "n_tokens": [n_tokens],
                "weights": [(weighted_sum / n_tokens).astype(np.float32).tobytes()],
            }
        )


def _score_partition(
    batches: Iterator[pa.RecordBatch], vocabulary: _Vocabulary, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Score documents with rare words treated as unseen, and emit those words so a later join can correct the scores."""
    network = vocabulary.network(weights)
    log_unknown_total = np.log10(vocabulary.token_counts[_UNKNOWN_TOKEN])
    for batch in batches:
        chunk_results = []
        for chunk in text_chunks([batch]):
            hashes, counts, token_ids, bounds = vocabulary.encode(chunk["text"])
            log_counts = np.log10(counts + 1)
            per_token = (
                counts > 0,
                log_counts,
                (log_counts - log_unknown_total) * (token_ids == _UNKNOWN_TOKEN),
            )
            doc_sums = [np.add.reduceat(values, bounds[:-1]) for values in per_token]
            chunk_results.append(
                (token_ids, hashes[counts == 0], np.diff(bounds), *doc_sums)
            )
        token_ids, rare_hashes, n_tokens, n_known, base_scores, unknown_scores = map(
            np.concatenate, zip(*chunk_results)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "n_known": n_known,
                "base_score": base_scores,
                "score": network.log_likelihoods(token_ids, sizes_to_bounds(n_tokens))
                / np.log(10)
                + unknown_scores,
                "rare": pa.ListArray.from_arrays(
                    sizes_to_bounds(n_tokens - n_known).astype(np.int32), rare_hashes
                ),
            }
        )
