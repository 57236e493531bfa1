"""Column expressions for read pairs, where each mate is a struct with `contig`, `is_rev` and `five_prime`."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, when

# Coefficients, from the constant term up, of the Chebyshev fit to erfc in Press et al., Numerical
# Recipes, section 6.2. Its relative error is below 1.2e-7 everywhere.
_ERFC_COEFFICIENTS = [
    -1.26551223,
    1.00002368,
    0.37409196,
    0.09678418,
    -0.18628806,
    0.27886807,
    -1.13520398,
    1.48851587,
    -0.82215223,
    0.17087277,
]
# Conversion factor from natural log-likelihood to matching bases: 1 / ln(4).
MATCHES_PER_NAT = 0.721


def five_prime_distance(mate1: Column, mate2: Column) -> Column:
    return F.abs(mate2.five_prime - mate1.five_prime)


def outer_distance(a: Column, b: Column) -> Column:
    """Return the length of the smallest interval covering both `ref_start`..`ref_end` spans."""
    return greatest(a.ref_end, b.ref_end) - least(a.ref_start, b.ref_start)


def is_inward_facing(a: Column, b: Column) -> Column:
    """Check whether two spans are on opposite strands of the same contig, with forward start <= reverse start."""
    forward_first = when(a.is_rev, b.ref_start <= a.ref_start).otherwise(
        a.ref_start <= b.ref_start
    )
    return (a.contig == b.contig) & (a.is_rev != b.is_rev) & forward_first


def orientation(mate1: Column, mate2: Column) -> Column:
    """Return FF or FR if mate 2 is downstream on mate 1's strand, else RR or RF. FF and RR are same-strand pairs."""
    downstream = (mate2.five_prime - mate1.five_prime) * when(
        mate1.is_rev, -1
    ).otherwise(1) > 0
    same_strand = mate1.is_rev == mate2.is_rev
    return (
        when(downstream & same_strand, "FF")
        .when(downstream, "FR")
        .when(same_strand, "RR")
        .otherwise("RF")
    )


def log_tail_probability(z_score: str) -> Column:
    """Compute the log of the two-tailed normal probability of `z_score`: ln erfc(|z| / sqrt(2))."""
    x = f"(abs({z_score}) / {math.sqrt(2)}D)"
    t = f"(2 / (2 + {x}))"
    series = "0D"
    for coefficient in reversed(_ERFC_COEFFICIENTS):
        series = f"({coefficient}D + {t} * {series})"
    return expr(f"ln({t}) - {x} * {x} + {series}")
