"""Staging of customer records: standardise, flag, upsert and report quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankspark.functions.columns import as_date, date_lit, ladder, round_half_up, ts_lit
from bankspark.operators.dedupe import latest_per_key

STAGED_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "date_of_birth", "address",
    "city", "province", "postal_code", "sin", "customer_since", "account_status",
    "processed_at", "data_quality_flag",
]


def quality_flag(email: Column, dob: Column, since: Column, today, check_start: bool = True) -> Column:
    """First-match data quality flag. ``email`` is the raw, untrimmed value; a
    null email or date passes its rule."""
    t = date_lit(today)
    steps = [
        (email.isNotNull() & ~email.like("%@%.%"), "INVALID_EMAIL"),
        (dob > t, "INVALID_DOB"),
    ]
    if check_start:
        steps.append((since > t, "INVALID_START_DATE"))
    return ladder(steps, "VALID")


def _standardised(df: DataFrame, as_of, check_start: bool) -> DataFrame:
    today = as_date(as_of)
    return df.select(
        "customer_id",
        F.upper(F.trim("first_name")).alias("first_name"),
        F.upper(F.trim("last_name")).alias("last_name"),
        F.lower(F.trim("email")).alias("email"),
        "phone", "date_of_birth", "address", "city", "province", "postal_code", "sin",
        "customer_since", "account_status",
        ts_lit(as_of).alias("processed_at"),
        quality_flag(F.col("email"), F.col("date_of_birth"), F.col("customer_since"), today,
                     check_start).alias("data_quality_flag"),
    )


def stage_customers(raw: DataFrame, as_of) -> DataFrame:
    """One staged row per customer: the latest record, with names trimmed and
    upper-cased, email trimmed and lower-cased, and a quality flag. Invalid
    rows are kept and flagged."""
    cols = [c for c in raw.columns if c in set(STAGED_COLUMNS) | {"loaded_at"}]
    return _standardised(latest_per_key(raw.select(*cols), "customer_id"), as_of, True)


def latest_inserts(changes: DataFrame) -> DataFrame:
    """Per customer, the winning INSERT change: latest loaded_at, ties to the
    greatest row. DELETE rows are ignored."""
    return latest_per_key(changes.filter(F.col("action") == "INSERT"), "customer_id")


def upsert_staged_customers(staged: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """Apply captured INSERT changes to the staged table.

    A matched customer takes only the new names, email and processing time; an
    unmatched one is inserted whole, flagged without the start-date rule.
    One full outer join on customer_id, which both sides are keyed by.
    """
    wins = _standardised(latest_inserts(changes), as_of, check_start=False)
    s, w = staged.alias("s"), wins.alias("w")
    joined = s.join(w, F.col("s.customer_id") == F.col("w.customer_id"), "full")
    matched_w = F.col("w.customer_id").isNotNull()
    has_s = F.col("s.customer_id").isNotNull()
    updated = {"first_name", "last_name", "email", "processed_at"}
    out = []
    for c in STAGED_COLUMNS:
        if c == "customer_id":
            out.append(F.coalesce(F.col("s.customer_id"), F.col("w.customer_id")).alias(c))
        elif c in updated:
            out.append(F.when(matched_w, F.col(f"w.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.when(has_s, F.col(f"s.{c}")).otherwise(F.col(f"w.{c}")).alias(c))
    return joined.select(*out)


def customer_quality_report(staged: DataFrame) -> DataFrame:
    """Staged rows per quality flag and each flag's share of all staged rows.

    The share is a window over the handful of aggregated flag rows, so the
    staged table is read once.
    """
    counts = staged.groupBy("data_quality_flag").agg(F.count(F.lit(1)).alias("record_count"))
    total = F.sum("record_count").over(Window.partitionBy())
    return counts.select(
        "data_quality_flag", "record_count",
        round_half_up(F.col("record_count").cast("decimal(38,0)") * 100 / total, 2).alias("percentage"),
    )
