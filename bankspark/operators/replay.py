"""Replaying customer changes day by day into the type-2 dimension, set-based.

Replaying day d runs: upsert that day's changes into staging, take the
snapshot at d, merge it into the dimension. Running that loop one Spark job per
day costs one full pass over staging and dimension per day. But a customer's
snapshot only changes on days when it has a change, or when a new year moves
its age and tenure. So a span of days is replayed in one pass: per customer,
one row per such candidate day, the staged row of that day by a running
"latest change so far", its snapshot, and run-length boundaries of the tracked
columns, which are exactly the days on which the daily merge opens a version.
Every window is per customer over its candidate days, which are bounded by its
number of changes, not by its transactions.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankspark.functions.columns import OPEN_END_DATE, customer_version_key, date_lit
from bankspark.operators.dimensions import (
    CUSTOMER_DIM_COLUMNS, SNAPSHOT_COLUMNS, snapshot_from_staged, tracked_signature,
)
from bankspark.operators.risk import current_bureau_score
from bankspark.operators.staging import STAGED_COLUMNS


@dataclass
class ReplayState:
    staged: DataFrame
    dimension: DataFrame
    kept: DataFrame | None = None

    def release(self) -> None:
        """Drop the span's kept frame once its outputs are written."""
        if self.kept is not None:
            self.kept.unpersist()


def replay_days(changes: DataFrame) -> list[_dt.date]:
    """The replay days: distinct calendar dates of loaded_at, ascending. A
    calendar-bounded list (a few hundred dates a year), so it is collected."""
    rows = changes.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows if r["d"] is not None]


def replay_span(spark: SparkSession, state: ReplayState, changes: DataFrame, scores: DataFrame,
                days: list[_dt.date]) -> ReplayState:
    """The state after replaying ``days`` (ascending, all after the state's
    last day) from ``state``; ``changes`` may hold other days' rows too."""
    first, last = days[0], days[-1]
    year_starts = [d for i, d in enumerate(days) if i == 0 or d.year != days[i - 1].year]
    day_col = F.to_date("loaded_at")
    ins = changes.filter((F.col("action") == "INSERT") & day_col.between(date_lit(first), date_lit(last)))

    # Winner of each (customer, day): latest loaded_at, ties to the greatest row.
    others = [c for c in ins.columns if c not in ("customer_id", "loaded_at")]
    win = ins.withColumn("_day", day_col).groupBy("customer_id", "_day").agg(
        F.max(F.struct("loaded_at", *others)).alias("_w"))
    win = win.select(
        "customer_id", "_day",
        F.struct(
            F.upper(F.trim("_w.first_name")).alias("first_name"),
            F.upper(F.trim("_w.last_name")).alias("last_name"),
            F.lower(F.trim("_w.email")).alias("email"),
        ).alias("_names"),
        F.struct(*[F.col(f"_w.{c}").alias(c) for c in STAGED_COLUMNS
                   if c not in ("customer_id", "processed_at", "data_quality_flag")]).alias("_row"),
        F.col("_w.email").alias("_raw_email"), F.col("_w.date_of_birth").alias("_dob"),
    )
    # The entry flag of a new customer depends on its entry day.
    win = win.withColumn("_flag", F.when(F.col("_raw_email").isNotNull() & ~F.col("_raw_email").like("%@%.%"),
                                         "INVALID_EMAIL")
                         .when(F.col("_dob") > F.col("_day"), "INVALID_DOB").otherwise("VALID"))

    staged = state.staged.select(*STAGED_COLUMNS)
    base_known = staged.select("customer_id", F.lit(True).alias("_known"))
    # Candidate days: every change day, plus, for every customer, each first
    # replay day of a year in the span (the span's first day included).
    people = staged.select("customer_id").unionByName(win.select("customer_id")).distinct()
    year_days = people.select("customer_id",
                              F.explode(F.array(*[date_lit(d) for d in year_starts])).alias("_day"))
    cand = win.select("customer_id", "_day").unionByName(year_days).distinct()
    cand = cand.join(win, ["customer_id", "_day"], "left").join(base_known, "customer_id", "left")
    w_run = Window.partitionBy("customer_id").orderBy("_day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy("customer_id").orderBy("_day") \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cand = cand.select(
        "customer_id", "_day", "_known",
        F.last("_names", ignorenulls=True).over(w_run).alias("_names_now"),
        F.first("_row", ignorenulls=True).over(w_all).alias("_entry_row"),
        F.first(F.when(F.col("_row").isNotNull(), F.col("_flag")), ignorenulls=True).over(w_all)
        .alias("_entry_flag"),
        F.first(F.when(F.col("_row").isNotNull(), F.col("_day")), ignorenulls=True).over(w_all)
        .alias("_entry_day"),
        F.max(F.when(F.col("_row").isNotNull(), F.col("_day"))).over(w_run).alias("_last_change"),
    )
    # A customer unknown to staging exists from its first change day on.
    cand = cand.filter(F.col("_known").isNotNull() | (F.col("_day") >= F.col("_entry_day")))

    s = staged.alias("s")
    j = cand.join(s, "customer_id", "left")

    def pick(c: str):
        if c in ("first_name", "last_name", "email"):
            return F.when(F.col("_names_now").isNotNull(), F.col(f"_names_now.{c}")) \
                .otherwise(F.col(f"s.{c}")).alias(c)
        if c == "data_quality_flag":
            return F.when(F.col("_known").isNotNull(), F.col("s.data_quality_flag")) \
                .otherwise(F.col("_entry_flag")).alias(c)
        if c == "processed_at":
            return F.when(F.col("_last_change").isNotNull(),
                          F.to_timestamp_ntz(F.concat(F.col("_last_change").cast("string"),
                                                      F.lit(" 23:59:59")))) \
                .otherwise(F.col("s.processed_at")).alias(c)
        return F.when(F.col("_known").isNotNull(), F.col(f"s.{c}")) \
            .otherwise(F.col(f"_entry_row.{c}")).alias(c)

    # Both outputs of the span read the daily rows, so they are kept for the
    # span (recomputable from the last checkpoint if an executor is lost).
    daily = j.select("_day", *[F.col("customer_id") if c == "customer_id" else pick(c)
                               for c in STAGED_COLUMNS]).persist()

    # Final staging: each customer's row on its last candidate day.
    w_last = Window.partitionBy("customer_id").orderBy(F.desc("_day"))
    new_staged = daily.withColumn("_rn", F.row_number().over(w_last)).filter(F.col("_rn") == 1) \
        .select(*STAGED_COLUMNS)
    untouched = staged.join(new_staged.select("customer_id"), "customer_id", "left_anti")
    new_staged = new_staged.unionByName(untouched)

    # Snapshots on candidate days and the versions they open.
    snap = snapshot_from_staged(daily.filter(F.col("data_quality_flag") == "VALID"),
                                current_bureau_score(scores), F.col("_day"))
    cur = state.dimension.filter(F.col("is_current")).select(
        "customer_id", F.col("effective_date").alias("_cur_eff"),
        tracked_signature().alias("_cur_sig"))
    snap = snap.withColumn("_sig", tracked_signature()).join(cur, "customer_id", "left")
    w_seq = Window.partitionBy("customer_id").orderBy("_day")
    snap = snap.withColumn("_prev_sig", F.coalesce(F.lag("_sig").over(w_seq), F.col("_cur_sig")))
    opened = snap.filter(F.col("_prev_sig").isNull() | (F.col("_prev_sig") != F.col("_sig")))
    versions = opened.select(
        *SNAPSHOT_COLUMNS, "_cur_eff",
        F.col("_day").alias("effective_date"),
        F.lead("_day").over(w_seq).alias("_next"),
    )
    new_versions = versions.select(
        customer_version_key().alias("customer_key"),
        *SNAPSHOT_COLUMNS, "effective_date",
        F.coalesce(F.col("_next"), date_lit(OPEN_END_DATE)).alias("expiration_date"),
        F.col("_next").isNull().alias("is_current"),
    )
    first_open = versions.groupBy("customer_id").agg(F.min("effective_date").alias("_first_open"))
    old = state.dimension.select(*CUSTOMER_DIM_COLUMNS).join(first_open, "customer_id", "left")
    is_old_current = F.col("is_current") & F.col("_first_open").isNotNull()
    kept = old.filter(~(is_old_current & (F.col("effective_date") == F.col("_first_open"))))
    kept = kept.select(
        *[c for c in CUSTOMER_DIM_COLUMNS if c not in ("expiration_date", "is_current")],
        F.when(is_old_current, F.col("_first_open")).otherwise(F.col("expiration_date"))
        .alias("expiration_date"),
        F.when(is_old_current, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    dim = kept.select(*CUSTOMER_DIM_COLUMNS).unionByName(new_versions.select(*CUSTOMER_DIM_COLUMNS))
    return ReplayState(new_staged, dim, daily)
