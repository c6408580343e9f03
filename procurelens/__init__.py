"""Procurement analytics on Spark: clean purchase orders, score suppliers,
price tariff scenarios and raise alerts when supplier performance shifts."""

from procurelens.config import (
    AlertThresholds,
    ScorecardConfig,
    ScoreWeights,
    TierThresholds,
)

__all__ = ["AlertThresholds", "ScorecardConfig", "ScoreWeights", "TierThresholds"]
