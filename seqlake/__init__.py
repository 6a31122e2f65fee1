"""seqlake: Spark jobs that prepare and maintain a mirror of public genomic reference data.

The package converts gene predictions to GTF and variant tables to VCF, builds sequence
records, transcript sequences and k-mer indexes, resolves which release of each catalogued
collection is current, verifies checksums, decides which files changed, traces stale derived
outputs and publishes staged files. Every job is a DataFrame plan; Python runs on executors
only where file bytes must be read or written.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
