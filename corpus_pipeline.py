"""From raw documents to a plan of training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All stages but the
last preserve the input columns, regardless of their names. Every stage handles texts of any length without
truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from strandline.llm.corpus import read_corpus_table
from strandline.llm.decontamination import drop_contaminated
from strandline.llm.near_duplicates import drop_near_duplicates
from strandline.llm.packing import Capacity, assemble_sequences, pack_pieces
from strandline.llm.quality import drop_low_quality
from strandline.llm.queries import default_tokenizer_file, packing_plan
from strandline.llm.secrets import SecretScanner
from strandline.llm.starter_findings import starter_findings
from strandline.llm.tokens import tokenized_pieces
from strandline.plans.workspace import ensure_min_parallelism, materialize_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows are treated alike."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates, and deduplicate identical rows.

    Null and empty texts are never near duplicates of another document. Null ids rank last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicate rows are treated alike."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and adjust `n_chars` by the change in text length.

    All rows are kept, including duplicates. Null and empty texts, and a null `n_chars`, are left unchanged.
    """
    scanner = SecretScanner.fit(starter_findings(spark))
    if "n_chars" not in docs.columns:
        return scanner.redact(docs)
    n_chars = col("n_chars")
    text_length = zeroifnull(length("text"))
    return scanner.redact(docs.withColumn("n_chars", n_chars - text_length)).withColumn(
        "n_chars", n_chars + text_length
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences.

    A null or empty text yields only the end token, long texts are split, and duplicate rows are each packed.
    """
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def _apply_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in stages:
        docs = materialize_table(
            stage(spark, ensure_min_parallelism(docs), sf_dir), name
        )
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents. Each result is materialized as Parquet under `spark.checkpoint.dir`."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Like `run`, but write the assembled sequences, with their token ids, to a new Parquet directory."""
    docs = ensure_min_parallelism(_apply_stages(STAGES[:-1], spark, sf_dir))
    pieces = tokenized_pieces(docs, default_tokenizer_file(), Capacity().longest_piece)
    assemble_sequences(pack_pieces(pieces)).write.parquet(output)
