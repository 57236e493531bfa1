"""Tests for genotyping a synthetic gene with 5,000 alleles."""

import numpy as np

from strandline.operators import class_pairs, genotyping
from strandline.sources.tables import SCHEMAS
from tests.helpers import collect

N_ALLELES = 5000


def test_prunes_block_pairs_and_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    tile_counts = []
    original_scored = class_pairs._scored
    variants = rng.random((N_ALLELES, 2, 2, 12)) < 0.3
    # Indexed by (allele, exon, unitig). Each exon has two unitigs from each of the donor's alleles.
    costs = np.concatenate(
        [
            (variants != variants[donor_allele]).sum(axis=3)
            for donor_allele in (17, 4242)
        ],
        axis=2,
    )
    costs[[18, 19]] = costs[17]
    rows = [
        (1, "gene", f"G*{allele:04d}", exon, 0, f"u{unitig}", 100, 1, "100M", int(cost))
        for (allele, exon, unitig), cost in np.ndenumerate(costs)
    ]
    monkeypatch.setattr(
        class_pairs,
        "_scored",
        lambda tiles_df, typing: (
            tile_counts.append(tiles_df.count()),
            original_scored(tiles_df, typing),
        )[1],
    )
    hits_df = genotyping.with_hit_metrics(
        spark.createDataFrame(rows, SCHEMAS["exon_hits"])
    )
    actual = collect(genotyping.genotype_on_primary_exons(hits_df))

    pair_costs = np.full((N_ALLELES, N_ALLELES), 999, np.int16)
    for a, allele_costs in enumerate(costs):
        n_lower_cost = (allele_costs < costs[a:]).sum(axis=2)
        pair_costs[a, a:] = np.where(
            (n_lower_cost > 0) & (n_lower_cost < 4),
            np.minimum(allele_costs, costs[a:]).sum(axis=2),
            255,
        ).sum(axis=1)
        pair_costs[a, a] = allele_costs.sum()
    expected = [
        (f"G*{a:04d}", f"G*{b:04d}", pair_costs.min())
        for a, b in np.argwhere(pair_costs == pair_costs.min())
    ]
    n_blocks = len(np.unique(costs, axis=0)) // genotyping.ALLELES_PER_BLOCK
    assert sorted(row[2:5] for row in actual) == expected and len(expected) >= 3
    assert n_blocks > 15 and sum(tile_counts) < n_blocks**2 / 3
