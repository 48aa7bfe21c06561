"""Popularity score of a song or singer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the popularity base B: plays, peak day, support, and the blend of
# activity (plays and peak) against support.
PLAYS_WEIGHT = 0.63
PEAK_WEIGHT = 0.37
ACTIVITY_WEIGHT = 0.8
SUPPORT_WEIGHT = 0.2
# Plays and support are averaged over 7 days, also for the 30-day horizon.
AVERAGING_DAYS = 7.0


def popularity_base(plays: Column, peak: Column, support: Column) -> Column:
    """B = 0.8*(0.63*ln(P/7+1) + 0.37*ln(K+1)) + 0.2*ln(S/7+1), floating-point division."""
    p = plays.cast("double")
    k = peak.cast("double")
    s = support.cast("double")
    return F.lit(ACTIVITY_WEIGHT) * (
        F.lit(PLAYS_WEIGHT) * F.log1p(p / AVERAGING_DAYS) + F.lit(PEAK_WEIGHT) * F.log1p(k)
    ) + F.lit(SUPPORT_WEIGHT) * F.log1p(s / AVERAGING_DAYS)


def popularity_score(plays: Column, peak: Column, support: Column, squared: bool = True) -> Column:
    """10*B^2 when ``squared``, else B."""
    b = popularity_base(plays, peak, support)
    return F.lit(10.0) * b * b if squared else b
