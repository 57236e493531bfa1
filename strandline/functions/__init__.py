"""Column expressions for bases, quality scores, CIGAR strings, SAM fields and alignment hits."""
