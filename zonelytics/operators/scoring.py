"""Visitor satisfaction index and neighbourhood labels.

The index is a weighted 0-10 score of four components:

=========  ===================================  ==================  ======
Component  Value on a 0-10 scale                Input when missing  Weight
=========  ===================================  ==================  ======
Lodging    2 x mean overall hotel rating        3                   0.30
Dining     grade-A percentage / 10              50                  0.20
Safety     10 - min(arrests / 50, 10)           0 arrests           0.30
Mobility   min(ridership / 500,000, 10)         0 rides             0.20
=========  ===================================  ==================  ======

Everything is computed in exact decimals and rounded half up once, so the
score never depends on binary floating point.
"""

from __future__ import annotations

from dataclasses import dataclass

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class IndexWeights:
    """Weights, scales and fill values of the satisfaction index."""

    lodging: str = "0.30"
    dining: str = "0.20"
    safety: str = "0.30"
    mobility: str = "0.20"
    rating_missing: str = "3"
    grade_a_missing: str = "50"
    arrests_per_point: int = 50
    rides_per_point: int = 500_000
    cap: int = 10


DEFAULT_WEIGHTS = IndexWeights()

# Thresholds on the rounded weekend-to-weekday ratio and the labels they give.
LEISURE_ABOVE = "0.35"
COMMUTER_BELOW = "0.20"
LEISURE_LABEL = "Leisure/Tourist Hub"
COMMUTER_LABEL = "Business/Commuter"
MIXED_LABEL = "Mixed Use"


def _dec(value: str | int | Decimal) -> Column:
    """An exact literal that is no wider than it needs to be, so that products keep all their places."""
    return F.lit(Decimal(value))


def index_components(rating: Column, pct_grade_a: Column, arrests: Column, rides: Column,
                     w: IndexWeights = DEFAULT_WEIGHTS) -> dict[str, Column]:
    """Exact decimal components; NULL inputs take the documented fill values.

    Divisors become factors, because a decimal division cuts its result.
    """
    r = F.coalesce(rating.cast("decimal(9,6)"), _dec(w.rating_missing))
    p = F.coalesce(pct_grade_a.cast("decimal(9,6)"), _dec(w.grade_a_missing))
    a = F.coalesce(arrests.cast("decimal(15,0)"), _dec(0))
    t = F.coalesce(rides.cast("decimal(15,0)"), _dec(0))
    cap = _dec(w.cap)
    return {
        "lodging_score": r * _dec(2),
        "dining_score": p * _dec("0.1"),
        "safety_score": cap - F.least(a * _dec(1 / Decimal(w.arrests_per_point)), cap),
        "mobility_score": F.least(t * _dec(1 / Decimal(w.rides_per_point)), cap),
    }


def satisfaction_index(rating: Column, pct_grade_a: Column, arrests: Column, rides: Column,
                       w: IndexWeights = DEFAULT_WEIGHTS) -> Column:
    """Weighted index rounded half up to 2 places, as a double."""
    c = index_components(rating, pct_grade_a, arrests, rides, w)
    total = (c["lodging_score"] * _dec(w.lodging) + c["dining_score"] * _dec(w.dining)
             + c["safety_score"] * _dec(w.safety) + c["mobility_score"] * _dec(w.mobility))
    return F.round(total, 2).cast("double")


def neighborhood_type(ratio: Column) -> Column:
    """Label from the rounded weekend ratio; NULL falls through to mixed use."""
    return (F.when(ratio > F.lit(LEISURE_ABOVE).cast("double"), F.lit(LEISURE_LABEL))
            .when(ratio < F.lit(COMMUTER_BELOW).cast("double"), F.lit(COMMUTER_LABEL))
            .otherwise(F.lit(MIXED_LABEL)))
