"""Tests that intermediate tables are stored compactly. All sequences are synthetic."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from strandline.plans.workspace import materialize_compact, materialize_with
from tests.helpers import collect
from tests.sample_data import SampleGenerator

BASES = SampleGenerator(51).bases(200_000)
TILES = [(start, BASES[start : start + 1000]) for start in range(0, len(BASES), 1000)]


@pytest.mark.parametrize(
    "store", [materialize_compact, lambda df, label: materialize_with(df, label, {})]
)
def test_materialized_table_uses_under_three_bits_per_base(spark, store):
    materialized = store(
        spark.createDataFrame(TILES, "tile_start long, bases string").coalesce(1),
        "tiles",
    )
    n_bytes = sum(
        Path(unquote(urlparse(file).path)).stat().st_size
        for file in materialized.inputFiles()
    )
    assert sorted(map(tuple, collect(materialized))) == TILES
    assert 8 * n_bytes / len(BASES) < 3
