"""Tests for stream recovery when the last batch's commit is missing from the checkpoint."""

import pytest
from pyspark.sql.functions import col

from strandline.options import preset
from strandline.queries.shared import to_alignment_table
from strandline.sources.versions import UpsertTable
from strandline.streaming.arrivals import read_table_stream
from strandline.streaming.ledger import BucketedKeyStore
from strandline.streaming.tables import (
    CurrentAlignments,
    FastqPairs,
    MappedReads,
    RunYield,
)
from tests.helpers import collect
from tests.models import streams
from tests.models.common import assert_same_rows
from tests.sample_data import write_table


@pytest.fixture
def interrupted(spark, sample, tmp_path):
    """Stream a table in two parts, simulating a failure after a batch is written but before it is committed."""

    def run_with_restart(table_name, start_query, overlap=0):
        rows = getattr(sample, table_name)
        for batch_id, batch_rows in enumerate(
            [rows[: len(rows) // 2 + overlap], rows[len(rows) // 2 - overlap :]]
        ):
            (tmp_path / f"in/{batch_id}").mkdir(parents=True)
            write_table(tmp_path / f"in/{batch_id}", table_name, batch_rows)
            start_query(
                read_table_stream(spark, str(tmp_path / "in"), table_name)
            ).awaitTermination()
            for commit_file in (tmp_path / "progress/commits").glob(f"*{batch_id}*"):
                commit_file.unlink()

    return run_with_restart


def test_pairs_are_deduplicated_when_lines_are_redelivered(
    spark, sample, tmp_path, interrupted
):
    pairs = FastqPairs(spark, str(tmp_path))
    paired_run_ids = [run.run_id for run in sample.seq_runs if run.layout == "paired"]
    interrupted(
        "fastq_lines",
        lambda lines: pairs.follow(lines.where(col("run_id").isin(paired_run_ids))),
        overlap=1500,
    )
    assert_same_rows(collect(pairs.current()), streams.stream_fastq_pairs(sample))
    expected_keys = {
        (r.run_id, r.chunk_no, r.record_no)
        for r in sample.records
        if r.run_id in paired_run_ids
    }
    assert sorted(
        row[:3] for row in collect(pairs.current()) + collect(pairs.unpaired())
    ) == sorted(expected_keys)


def test_key_store_reads_only_buckets_matching_batch(spark, tmp_path):
    key_store = BucketedKeyStore(spark, str(tmp_path), ["chunk_no"])
    for batch_id in range(2):
        key_store.note(
            spark.range(10).selectExpr("id AS chunk_no", f"{batch_id} AS record_no"),
            batch_id,
        )
    candidate_keys = key_store.near(
        spark.range(0, 10, 9).selectExpr("id AS chunk_no", "5 AS record_no"), before=1
    )
    assert_same_rows(collect(candidate_keys), [(0, 0), (9, 0)])
    assert len({file.rsplit("/", 1)[0] for file in candidate_keys.inputFiles()}) == 2


def test_run_yield_is_not_double_counted_on_replay(
    spark, sample, load, tmp_path, interrupted
):
    totals = RunYield(spark, str(tmp_path))
    interrupted("seq_reads", lambda reads: totals.follow(reads, load("seq_runs")))
    assert_same_rows(collect(totals.current()), streams.stream_run_yield(sample))


def test_alignment_batch_replay_is_idempotent(spark, sample, tmp_path, interrupted):
    alignments = CurrentAlignments(spark, str(tmp_path))
    interrupted("alignments", alignments.follow)
    assert_same_rows(
        collect(alignments.current()), streams.stream_alignment_upsert(sample)
    )


def test_alignment_stream_is_stateless_and_allows_compaction_before_replay(
    spark, sample, tmp_path, interrupted
):
    alignments = CurrentAlignments(spark, str(tmp_path))

    def compact_and_start(records):
        alignments.table.compact()
        return alignments.follow(records)

    interrupted("alignments", compact_and_start)
    assert (tmp_path / "table/snapshots/0").exists() and not (
        tmp_path / "progress/state"
    ).exists()
    assert_same_rows(
        collect(alignments.current()), streams.stream_alignment_upsert(sample)
    )


def test_compaction_preserves_upsert_table_contents(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key int, value int", ["key"])
    expected = {}
    for version in range(5):
        changes = {0: version, version: version}
        table.upsert(
            spark.createDataFrame(list(changes.items()), "key int, value int"), version
        )
        expected |= changes
        if version % 2:
            table.compact()
        assert_same_rows(collect(table.current()), expected.items())


def test_mapped_reads_are_independent_of_batching_and_restarts(
    spark, run, load, index, tmp_path, interrupted
):
    mapped = MappedReads(spark, str(tmp_path))
    runs = load("seq_runs").where("platform = 'short'")
    options = preset("short", alt_aware=False)
    interrupted(
        "seq_reads",
        lambda reads: mapped.follow(
            reads.join(runs, "run_id", "semi"), runs, index, options
        ),
    )
    expected = run("stream_align_reads").rows
    assert_same_rows(
        collect(
            to_alignment_table(mapped.current().where("line_no = 0")).select(
                *expected[0]._fields
            )
        ),
        expected,
    )
