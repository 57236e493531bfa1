"""Readers and writers for tables and for FASTQ, FASTA, SAM and BED text."""
