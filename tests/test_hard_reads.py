"""Tests for repeats, rearrangements and long unseeded read ends, using a synthetic reference."""

import re

import pytest
from strandline.align.index import Index
from strandline.operators import assembly, hits
from strandline.operators.reference import with_alt_flag
from strandline.options import preset
from tests.helpers import collect
from tests.models.alignments import get_tag
from tests.models.common import revcomp
from tests.planted import GENOME, UNIQUE, UNIT, create_reference_tables


def test_assembles_low_coverage_region_alongside_high_coverage_region(spark):
    rows = [(1, "gene", UNIT)] * 8000 + [
        (1, "gene", UNIQUE[start : start + 126]) for start in range(0, len(UNIQUE), 100)
    ]
    unitigs = collect(
        assembly.assemble(
            spark.createDataFrame(rows, "donor_id long, gene string, seq string")
        )
    )
    assert {row.bases for row in unitigs} == {
        min(bases, revcomp(bases)) for bases in (UNIT, UNIQUE)
    }
