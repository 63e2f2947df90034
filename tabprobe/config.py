"""Thresholds that steer the column rules, the score and the cleaning defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Rule thresholds; every field can be overridden per call."""

    skew: float = 2.0
    """A column is skewed when the absolute bias-corrected skewness exceeds this."""
    outlier_pct: float = 5.0
    """A column has outliers when more than this percentage of values has |z| > 3."""
    low_cv: float = 0.001
    """A column varies too little when std / |mean| is below this."""
    z: float = 3.0
    """Distance from the mean, in standard deviations, that makes a value an outlier."""
    drop_threshold: float = 0.5
    """Share of rows a column must fill to survive cleaning."""


DEFAULT = Thresholds()
