"""A synthetic reference with known repeats, and helpers for building test reads and reference tables."""

from strandline.sources.tables import SCHEMAS
from tests.helpers import collect
from tests.sample_data import SampleGenerator


def mutate_bases(seq, *positions):
    return "".join(
        "ACGT"["ACGT".index(base) - 1] if i in positions else base
        for i, base in enumerate(seq)
    )


GENERATOR = SampleGenerator(11)
UNIQUE, UNIT, FAMILY, TWIN = (GENERATOR.bases(size) for size in (20_000, 100, 100, 300))
FLANKS = [GENERATOR.bases(400) for _ in range(70)]
GENOME = {
    "unique": UNIQUE + TWIN + GENERATOR.bases(2000) + TWIN,
    "tandem": GENERATOR.bases(500) + GENERATOR.bases(7) * 16 + GENERATOR.bases(500),
    "copies": "".join(UNIT + GENERATOR.bases(60) for _ in range(600)),
    "family": "".join(FAMILY + flank for flank in FLANKS),
    "diverged": mutate_bases(UNIQUE[15_000:16_000], *range(300, 1000, 18)),
}


def create_reference_tables(spark, genome):
    contigs = [
        (contig_id, name, None, len(bases))
        for contig_id, (name, bases) in enumerate(genome.items())
    ]
    tiles = [
        (name, start, bases[start : start + 1000])
        for name, bases in genome.items()
        for start in range(0, len(bases), 1000)
    ]
    return spark.createDataFrame(
        contigs, SCHEMAS["ref_contigs"]
    ), spark.createDataFrame(tiles, SCHEMAS["ref_tiles"])
