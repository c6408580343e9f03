"""Parameters of the supplier scorecard, checked together where they are put together."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple


class ScoreWeights(NamedTuple):
    """Share of each risk driver in the score."""

    on_time: float = 0.30
    volatility: float = 0.20
    tariff: float = 0.25
    defect: float = 0.25


class TierThresholds(NamedTuple):
    """Lowest rounded score of the Red and of the Yellow tier."""

    red: float = 30.0
    yellow: float = 15.0


class AlertThresholds(NamedTuple):
    """Changes from one snapshot to the next that raise an alert."""

    score_surge: float = 5.0
    on_time_drop: float = 0.05
    defect_spike: float = 0.02


@dataclass(frozen=True)
class ScorecardConfig:
    """What a scorecard job can be told; ``ValueError`` if the parts don't fit together."""

    weights: ScoreWeights = ScoreWeights()
    tiers: TierThresholds = TierThresholds()
    alerts: AlertThresholds = AlertThresholds()
    lead_time_stdev_cap_days: float = 20.0
    exempt_country: str = "United States"

    def __post_init__(self) -> None:
        problems = {
            "weights must sum to 1.0": math.isclose(math.fsum(self.weights), 1.0, abs_tol=1e-6),
            "the Red tier must start above the Yellow one": self.tiers.red > self.tiers.yellow,
            "the lead-time cap must be positive": self.lead_time_stdev_cap_days > 0,
        }
        if failed := [problem for problem, fine in problems.items() if not fine]:
            raise ValueError("; ".join(failed))


DEFAULT_CONFIG = ScorecardConfig()
