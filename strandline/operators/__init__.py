"""DataFrame operators for reads, references, seeds, hits, alignments and genotypes."""
