"""Scoring configuration: weights and rule points, as plain parameters.

The defaults are the published scoring rules. Every number can be changed
per run; nothing is read from files at execution time.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SupplyRules:
    missing_or_zero_points: float = 60.0
    single_license_points: float = 45.0
    two_license_points: float = 20.0
    three_or_more_points: float = 0.0
    single_supplier_points: float = 35.0
    import_manufacturer_ratio_max_points: float = 15.0
    expiring_license_points_each: float = 10.0
    max_score: float = 100.0


@dataclass(frozen=True)
class DemandRules:
    demand_rank_percentile_max_points: float = 70.0
    demand_share_within_group_max_points: float = 20.0
    yoy_growth_max_points: float = 10.0
    yoy_growth_full_points_at: float = 1.0
    three_year_cv_max_points: float = 10.0
    three_year_cv_full_points_at: float = 1.0
    max_score: float = 100.0


@dataclass(frozen=True)
class RecallRules:
    recall_12m_points_each: float = 35.0
    recall_24m_points_each: float = 15.0
    severe_recall_points: float = 50.0
    max_score: float = 100.0


# Component weights of the total score; an unlisted component weighs 0.
DEFAULT_WEIGHTS = {
    "supply_score": 35.0,
    "demand_score": 25.0,
    "recall_score": 20.0,
    "global_shortage_score": 10.0,
    "price_or_exit_score": 10.0,
}

# Risk level thresholds on the unrounded total.
HIGH_AT = 70.0
MEDIUM_AT = 40.0

# The as-of date the scheduled refresh uses unless told otherwise.
DEFAULT_AS_OF = "2026-06-30"


@dataclass(frozen=True)
class ScoringConfig:
    weights: dict = field(default_factory=lambda: dict(DEFAULT_WEIGHTS))
    supply: SupplyRules = SupplyRules()
    demand: DemandRules = DemandRules()
    recall: RecallRules = RecallRules()
