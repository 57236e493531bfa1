"""Tests for the mappers using synthetic reads with known origins."""

from dataclasses import replace

import pytest
from strandline.options import InsertSize, Scoring, preset
from tests.helpers import collect
from tests.models.alignments import get_tag
from tests.models.common import revcomp
from tests.planted import mutate_bases

SCHEMA = "run_id long, frag_id string, mate int, qname string, seq string, qual string, remark string"


@pytest.fixture(scope="module")
def planted(sample):
    chr3 = sample.genome["chr3"]
    chr1 = sample.genome["chr1"]
    return {
        "exact": [chr3[3000:3100]],
        "reverse": [revcomp(mutate_bases(chr3[3000:3100], 30))],
        "deletion": [chr3[4000:4050] + chr3[4053:4103]],
        "chimera": [chr3[5000:5040] + revcomp(chr3[7000:7060])],
        "repeat": [chr1[3700:3800]],
        "allele": [sample.genome["HLA-XA*02:01"][100:250]],
        "foreign": ["ACGTTGCA" * 12],
        "empty": [""],
        "pair": [chr3[6000:6100], revcomp(chr3[6200:6300])],
        "seedless": [
            chr3[2000:2100],
            revcomp(mutate_bases(chr3[2210:2310], *range(10, 100, 15))),
        ],
        "apart": [chr3[2000:2100], revcomp(chr3[7500:7600])],
        "settled": [chr1[3450:3550], revcomp(chr1[3650:3750])],
    }


@pytest.mark.parametrize(
    "make",
    [
        lambda: preset("sanger"),
        lambda: preset("legacy", seed_len=20),
        lambda: preset("short", seed_len=40),
        lambda: preset("short", max_alternatives=-1),
        lambda: preset("legacy", miss_rate=2),
        lambda: preset("long", max_score_drop=50),
        lambda: preset("short", repeat_copies=1),
        lambda: Scoring(match=0),
        lambda: InsertSize(0),
    ],
)
def test_invalid_options_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
