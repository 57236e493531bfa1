"""Tests for unitig assembly on synthetic sequences: long paths, cycles and hairpins."""

from strandline.operators import assembly
from tests.helpers import collect
from tests.models.common import revcomp
from tests.models.genes import build_solid_unitigs
from tests.sample_data import SampleGenerator

K = assembly.GRAPH_K


def linearise(cycle):
    """Linearise a circular sequence so that it ends with the lexicographically smallest k-mer across both strands."""
    length = len(cycle) + K - 1
    rotations = [
        (strand * K)[pos : pos + length]
        for strand in (cycle, revcomp(cycle))
        for pos in range(len(cycle))
    ]
    return min(rotations, key=lambda rotation: rotation[-K:])


def test_paths_and_cycles_are_assembled_in_bounded_blocks(spark, monkeypatch):
    generator = SampleGenerator(5)
    blocks = []
    original_fn = assembly._spelled_blocks
    path = generator.bases(500)
    stem = generator.bases(60)
    cycles = [generator.bases(64), generator.bases(101), "AC", "ACT"]
    cases = [(path, path), (path[:K], path[:K]), ("A" * 40, "A" * K)]
    cases += [(stem + revcomp(stem), stem + revcomp(stem)[: K // 2])]
    cases += [(cycle * K, linearise(cycle)) for cycle in cycles]

    def capture_blocks(*args):
        blocks.append(original_fn(*args))
        return blocks[-1]

    monkeypatch.setattr(assembly, "SPELLED_BLOCK", 16)
    monkeypatch.setattr(assembly, "_spelled_blocks", capture_blocks)
    rows = [(donor_id, "gene", seq) for donor_id, (seq, _) in enumerate(cases)]
    unitigs = collect(
        assembly.assemble(
            spark.createDataFrame(rows, "donor_id long, gene string, seq string")
        )
    )
    expected = [min(bases, revcomp(bases)) for _, bases in cases]
    assert sorted((row.donor_id, row.bases) for row in unitigs) == list(
        enumerate(expected)
    )
    assert blocks[0].selectExpr("max(length(bases))").first()[0] == 16 + K - 1


def test_each_solid_kmer_belongs_to_one_unitig(spark):
    generator = SampleGenerator(6)
    stem = generator.bases(50)
    branch = generator.bases(40)
    sequences = [
        stem + "A" + branch[:20],
        revcomp(stem + "C"),
        stem.lower() + "N" + stem,
        generator.bases(33) * 3,
    ]
    sequences += [stem[:30] + revcomp(stem[:30]), "A" * 30, "ACT" * 20, "*", ""] * 2
    reads = spark.createDataFrame(
        [(1, "gene", seq) for seq in sequences],
        "donor_id long, gene string, seq string",
    )
    actual = collect(assembly.solid_unitigs(reads, k=11).drop("donor_id", "gene"))
    assert sorted(actual) == build_solid_unitigs(sequences, k=11)
