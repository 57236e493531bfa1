"""Tests for insert size drift in a synthetic run where some batches have too few usable pairs to fit a model."""

import pytest

from strandline.operators import batch_models
from strandline.options import preset
from strandline.sources.tables import SCHEMAS
from strandline.streaming.insert_models import InsertModels
from tests.helpers import collect
from tests.planted import GENOME, create_reference_tables

# The insert size and mapping quality of each batch of 20 pairs.
BATCHES = [(300, 0), (300, 60), (300, 0), (700, 0), (700, 60), (700, 0)]


@pytest.fixture(scope="module")
def drifting(spark):
    rows = [
        (
            2 * n + mate,
            1,
            f"t{n}",
            flag,
            "unique",
            pos,
            mapq,
            "50M",
            "=",
            0,
            0,
            "A" * 50,
            "*",
            None,
            None,
        )
        for n, (insert_size, mapq) in enumerate(
            batch for batch in BATCHES for _ in range(20)
        )
        for mate, (flag, pos) in enumerate([(65, 1), (145, insert_size - 49 + n % 5)])
    ]
    return (
        spark.createDataFrame(rows, SCHEMAS["alignments"]),
        create_reference_tables(spark, GENOME)[0],
        [20],
    )


@pytest.fixture(scope="module")
def carried(drifting):
    return sorted(collect(batch_models.forward_fill_models(*drifting)))


def test_forward_fills_sparse_batches_and_tracks_drift(carried):
    expected = [
        (None, None, 20),
        (1, 302, 20),
        (1, 302, 20),
        (1, 302, 0),
        (4, 702, 20),
        (4, 702, 20),
    ]
    assert [
        (row.model_batch_no, row.mean, row.n_fitting) for row in carried
    ] == expected


def test_stream_buffers_out_of_order_batches_and_restores_state(
    spark, drifting, carried, tmp_path
):
    summaries_df = batch_models.batch_summaries(*drifting)
    models = InsertModels(spark, str(tmp_path / "models"))
    summaries_df = summaries_df.checkpoint()
    for batch_numbers, n_finalised in [([5, 1, 0, 3], 2), ([2, 1, 4], 6)]:
        summaries_df.where(summaries_df.batch_no.isin(batch_numbers)).write.parquet(
            str(tmp_path / "in"), "append"
        )
        models.follow(
            spark.readStream.schema(summaries_df.schema).parquet(str(tmp_path / "in"))
        ).awaitTermination()
        assert sorted(collect(models.current())) == carried[:n_finalised]
