"""Business rules as column expressions.

Every ladder is first-match; a null input falls to the final value unless a
rule says otherwise. Thresholds sit in frozen dataclasses so a caller can pass
other values without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankspark.functions.columns import ladder


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- customers

# Province codes per region; any other value, null included, is 'Northern'.
REGION_PROVINCES = {
    "Central": ("ON", "QC"),
    "Western": ("BC", "AB", "SK", "MB"),
    "Atlantic": ("NB", "NS", "PE", "NL"),
}


def region(province: Column | str) -> Column:
    p = _c(province)
    return ladder([(p.isin(*codes), name) for name, codes in REGION_PROVINCES.items()], "Northern")


def age_group(age: Column | str) -> Column:
    a = _c(age)
    return ladder([(a < 25, "18-24"), (a < 35, "25-34"), (a < 45, "35-44"),
                   (a < 55, "45-54"), (a < 65, "55-64")], "65+")


def tenure_category(years: Column | str) -> Column:
    y = _c(years)
    return ladder([(y >= 10, "Long-term (10+ years)"), (y >= 5, "Established (5-9 years)"),
                   (y >= 2, "Developing (2-4 years)")], "New (0-1 years)")


def customer_segment(age: Column | str) -> Column:
    """Banking segment by age; a null age is 'Young Professional'."""
    a = _c(age)
    return ladder([(a >= 65, "Senior Banking"), (a >= 45, "Established Banking"),
                   (a >= 30, "Prime Banking")], "Young Professional")


def score_risk_tier(score: Column | str) -> Column:
    """Four-level tier of the customer dimension."""
    s = _c(score)
    return ladder([(s >= 750, 1), (s >= 650, 2), (s >= 550, 3)], 4).cast("int")


def years_between(later_date: Column, earlier: Column | str) -> Column:
    """Calendar-year boundaries crossed, year(later) - year(earlier)."""
    return (F.year(later_date) - F.year(_c(earlier))).cast("int")


# ------------------------------------------------------------ bureau scores

def bureau_risk_band(score: Column | str) -> Column:
    """Fixed inclusive score bands; anything else, null included, is UNKNOWN."""
    s = _c(score)
    return ladder([
        (s.between(800, 900), "VERY_LOW"),
        (s.between(750, 799), "LOW"),
        (s.between(650, 749), "MEDIUM"),
        (s.between(600, 649), "MEDIUM_HIGH"),
        (s.between(550, 599), "HIGH"),
        (s.between(300, 549), "VERY_HIGH"),
    ], "UNKNOWN")


# -------------------------------------------------------------------- fraud

@dataclass(frozen=True)
class FraudRules:
    baseline_days: int = 90
    baseline_min_count: int = 5
    velocity_days: int = 7
    z_points: tuple = ((3.0, 3), (2.0, 2), (1.5, 1))
    outlier_z: float = 3.0
    large_vs_p95: float = 2.0
    night_hours: tuple = (2, 5)
    hour_distance: int = 6
    weekend_vs_mean: float = 2.0
    high_level: int = 5
    medium_level: int = 3
    critical_alert: int = 8
    alert_window_hours: int = 1


FRAUD = FraudRules()


# --------------------------------------------------------------------- risk

@dataclass(frozen=True)
class RiskRules:
    behaviour_months: int = 12
    recent_days: int = 30
    large_amount: int = 10000
    live_large_amount: int = 5000
    live_window_hours: int = 24


RISK = RiskRules()


def credit_risk_tier(score: Column | str) -> Column:
    s = _c(score)
    return ladder([(s >= 800, 1), (s >= 750, 2), (s >= 700, 3), (s >= 650, 4),
                   (s >= 600, 5), (s >= 550, 6)], 7).cast("int")


def tenure_risk_tier(years: Column | str) -> Column:
    y = _c(years)
    return ladder([(y >= 10, 1), (y >= 5, 2), (y >= 2, 3), (y >= 1, 4)], 5).cast("int")


def behavior_risk_tier(volatility: Column | str) -> Column:
    v = _c(volatility)
    return ladder([(v <= 100, 1), (v <= 500, 2), (v <= 1000, 3), (v <= 2000, 4)], 5).cast("int")


def activity_risk_tier(recent: Column | str) -> Column:
    r = _c(recent)
    return ladder([(r >= 20, 1), (r >= 10, 2), (r >= 5, 3), (r >= 1, 4)], 5).cast("int")


def final_risk_category(total: Column | str) -> Column:
    t = _c(total)
    return ladder([(t <= 8, "LOW"), (t <= 15, "MEDIUM"), (t <= 22, "HIGH")], "VERY_HIGH")


def live_risk_category(points: Column | str) -> Column:
    p = _c(points)
    return ladder([(p >= 70, "CRITICAL"), (p >= 50, "HIGH"), (p >= 30, "MEDIUM")], "LOW")
