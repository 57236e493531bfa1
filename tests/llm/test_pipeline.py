import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np

import corpus_pipeline
from strandline.llm import queries
from strandline.llm.secrets import MASK
from strandline.llm.tokens import ID_TYPE
from strandline.plans.workspace import materialize_table
from tests.llm.samples import FAKE_TOKEN

QUERIES = [
    queries.near_duplicates,
    queries.secret_scan,
    queries.language_model_scores,
    queries.repeated_passages,
    queries.quality_rules,
    queries.benchmark_contamination,
    queries.packed_sequences,
    queries.document_languages,
    queries.web_archive_index,
    queries.hashed_shards,
    corpus_pipeline.run,
]


def missing_doc_id_counts(before, after):
    return Counter(
        row.doc_id
        for row in (Counter(before.collect()) - Counter(after.collect())).elements()
    )


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    tables = [spark.read.parquet(f"{corpus}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialize_table(stage(spark, tables[-1], corpus), name))
    raw, filtered, deduplicated, decontaminated, redacted, packed = tables
    assert all(
        table.dtypes == raw.dtypes
        for table in (filtered, deduplicated, decontaminated, redacted)
    )
    assert missing_doc_id_counts(raw, filtered) == Counter(
        [102, *range(106, 115), None]
    )
    assert missing_doc_id_counts(filtered, deduplicated) == Counter(
        [100, 101, 115, 115, None]
    )
    assert missing_doc_id_counts(deduplicated, decontaminated) == Counter([103])
    assert (
        missing_doc_id_counts(decontaminated, redacted)
        == missing_doc_id_counts(redacted, decontaminated)
        == Counter([104])
    )
    masked = redacted.where("doc_id = 104").first()
    assert (
        MASK in masked.text
        and FAKE_TOKEN not in masked.text
        and masked.n_chars == len(masked.text)
    )
    assert Counter(packed.where("piece = 0").select("doc_id").collect()) == Counter(
        decontaminated.select("doc_id").collect()
    )


def test_written_sequences_contain_planned_pieces(spark, corpus, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            corpus_pipeline.write_sequences, spark, corpus, str(tmp_path / "sequences")
        )
        planned = Counter(
            (row.doc_id, row.ids_crc32)
            for row in corpus_pipeline.run(spark, corpus).collect()
        )
        write_future.result()
    pieces = Counter()
    for row in spark.read.parquet(str(tmp_path / "sequences")).collect():
        parts = np.split(np.frombuffer(row.ids, ID_TYPE), np.cumsum(row.lengths))
        pieces.update(zip(row.doc_ids, map(zlib.crc32, parts)))
    retained_ids = {doc_id for doc_id, _ in planned}
    assert (
        pieces == planned
        and {0, 104} <= retained_ids
        and not retained_ids & {100, 103, 110}
    )


def test_downstream_stages_accept_unfiltered_rows(spark, corpus):
    raw = spark.read.parquet(f"{corpus}/documents.parquet")
    duplicate_ids = [100, 101, 102, 114, 115, 115, None]
    assert missing_doc_id_counts(
        raw, corpus_pipeline.deduplicate(spark, raw, corpus)
    ) == Counter(duplicate_ids)
    assert missing_doc_id_counts(
        raw, corpus_pipeline.decontaminate(spark, raw, corpus)
    ) == Counter([103])
    assert missing_doc_id_counts(
        raw, corpus_pipeline.redact_secrets(spark, raw, corpus)
    ) == Counter([104])


def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus):
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda query: query(spark, empty_corpus).collect(), QUERIES)
        )
