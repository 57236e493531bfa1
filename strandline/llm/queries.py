"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains documents (doc_id, text, lang, source), pages (page_id, url, html) and benchmark
(item_id, text). Queries that write files take an optional `output` directory, which must not exist yet.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, crc32, length, lit

from strandline.llm.byte_pairs import Vocabulary, decode_documents, encode_documents
from strandline.llm.capture_index import build_capture_histories, write_cdxj
from strandline.llm.corpus import read_corpus_table, in_fold, text_bytes
from strandline.llm.decontamination import find_contamination
from strandline.llm.divergence import TermCounts
from strandline.llm.language_model import LanguageModel
from strandline.llm.languages import LanguageProfiles
from strandline.llm.minhash import MinHash
from strandline.llm.near_duplicates import near_duplicate_groups
from strandline.llm.packing import Capacity, pack_pieces
from strandline.llm.quality import assess_quality
from strandline.llm.repeats import remove_repeats
from strandline.llm.secrets import SecretScanner
from strandline.llm.sharding import ShardTree, write_shards
from strandline.llm.starter_findings import starter_findings
from strandline.llm.tokens import tokenized_pieces
from strandline.llm.warc import read_archives, write_archives
from strandline.plans.workspace import new_temp_path

N_SHARDS = 40
# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% shingle similarity and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), MinHash(min_percent=85)
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets detected in each document and a digest of its redacted text."""
    scanned = SecretScanner.fit(starter_findings(spark)).scan(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scanned.selectExpr(
        "doc_id",
        "size(secrets) > 0 AS has_secret",
        "n_candidates",
        "secrets",
        "sha2(text, 256) AS redacted_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with one of seven folds held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = LanguageModel.fit(documents.where(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 200 bytes and return per-document counts and a digest of the remaining text."""
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality metrics and filter results. `base_failed` flags overly short or repetitive text."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = arrays_overlap(
        "failed_rules", lit(["n_words", "repeat_word_ratio"])
    ).alias("base_failed")
    assessed = assess_quality(read_corpus_table(spark, data_dir, "documents"))
    return assessed.select("doc_id", *count_cols, base_failed, "kept", "failed_rules")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    return find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def packing_plan(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Assign document pieces to positions in 2048-token sequences, replacing their token ids with a checksum."""
    capacity = Capacity()
    pieces = tokenized_pieces(
        documents, tokenizer_file or default_tokenizer_file(), capacity.longest_piece
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence packing plan for all documents."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages using profiles trained with one of three folds held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    predictions = LanguageProfiles.fit(documents.where(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def web_archive_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each record with its index position.

    The output contains the directories `archives` and `index`; the latter holds sorted CDXJ part files.
    """
    output = output or new_temp_path(spark, "collection")
    write_archives(read_corpus_table(spark, data_dir, "pages"), f"{output}/archives")
    histories = build_capture_histories(read_archives(spark, f"{output}/archives"))
    write_cdxj(histories, f"{output}/index")
    return histories.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def hashed_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to shards and return each one's location, plus its shard if one more shard were added."""
    documents = read_corpus_table(spark, data_dir, "documents")
    stored = write_shards(
        documents, ShardTree.even(N_SHARDS), output or new_temp_path(spark, "shards")
    )
    doc_id = col("document.doc_id").cast("long")
    text = text_bytes("document.text")
    return stored.select(
        doc_id.alias("doc_id"),
        (length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        ShardTree.even(N_SHARDS + 1).shard_of(doc_id).alias("grown_shard"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    ranks_file = ranks_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    )
    vocabulary = Vocabulary.from_file(ranks_file)
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return decode_documents(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise distances between sources within a language and each source's 50 most distinctive terms."""
    counts = TermCounts.of(read_corpus_table(spark, data_dir, "documents"))
    pairs = counts.source_distances().withColumn("part", lit("pair"))
    terms = counts.typical_terms().withColumn("part", lit("term"))
    return pairs.union(terms).select("lang", "source", "part", "item", "value", "rank")
