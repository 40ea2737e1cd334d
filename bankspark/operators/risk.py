"""Customer and credit risk: bureau scores, risk tiers and live risk.

Every per-customer aggregate is a map-side-combinable ``groupBy`` over the
transactions, so a customer with a third of all rows costs one partial row
per input partition, not one task holding its rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankspark.functions.columns import (
    add_months, as_date, as_timestamp, date_lit, flag_list, ladder, mean_of, round_half_up, ts_lit,
)
from bankspark.functions.rules import (
    RISK, RiskRules, activity_risk_tier, behavior_risk_tier, bureau_risk_band, credit_risk_tier,
    customer_segment, final_risk_category, live_risk_category, tenure_risk_tier, years_between,
)
from bankspark.operators.dedupe import latest_columns, transactions_in_window

PROFILE_COLUMNS = [
    "customer_id", "first_name", "last_name", "customer_age", "customer_tenure_years",
    "customer_segment", "customer_since", "account_status", "credit_score",
    "bureau_risk_category", "total_transactions", "avg_transaction_amount",
    "transaction_volatility", "recent_transactions", "large_transactions",
    "last_transaction_date", "credit_risk_tier", "tenure_risk_tier", "behavior_risk_tier",
    "activity_risk_tier", "channel_risk_tier", "composite_risk_score", "final_risk_category",
    "risk_factors", "scored_at",
]


def current_bureau_score(scores: DataFrame) -> DataFrame:
    """The one score per customer that customer-level jobs use: the current
    Equifax row with the latest date, then the highest score, then the greatest
    category, nulls lowest. Names are matched exactly."""
    cand = scores.filter((F.col("bureau_name") == "Equifax") & (F.col("score_type") == "Current"))
    best = F.max(F.struct("score_date", "credit_score", "risk_category")).alias("_b")
    return cand.groupBy("customer_id").agg(best).select(
        "customer_id", F.col("_b.credit_score").alias("credit_score"),
        F.col("_b.score_date").alias("score_date"), F.col("_b.risk_category").alias("risk_category"))


def banded_scores(scores: DataFrame) -> DataFrame:
    """Every score row with its fixed-range band; the supplied category is ignored."""
    return scores.select("customer_id", "bureau_name", "score_date", "score_type", "credit_score",
                         bureau_risk_band("credit_score").alias("bureau_risk_band"))


def credit_score_profile(scores: DataFrame) -> DataFrame:
    """One row profiling the score feed: volume, coverage, dates and the
    distribution of current scores and supplied categories.

    The scalar statistics are one aggregate; the category map is a second
    aggregate over the few category groups. The two single rows are stacked
    and folded, with no join.
    """
    current = (F.col("score_type") == "Current") & F.col("credit_score").isNotNull()
    cs = F.when(current, F.col("credit_score"))
    stats = scores.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.array_sort(F.collect_set("bureau_name")).alias("bureaus_covered"),
        F.min("score_date").alias("earliest_score_date"),
        F.max("score_date").alias("latest_score_date"),
        mean_of(cs).alias("mean_score"),
        F.percentile(cs, 0.5).alias("median_score"),
        F.stddev_samp(cs).alias("std_score"),
        F.min(cs).alias("min_score"),
        F.max(cs).alias("max_score"),
    )
    dist = scores.filter((F.col("score_type") == "Current") & F.col("risk_category").isNotNull()) \
        .groupBy("risk_category").agg(F.count(F.lit(1)).alias("n")) \
        .agg(F.map_from_entries(F.collect_list(F.struct("risk_category", "n")))
             .alias("risk_category_distribution"))
    return fold_single_rows(stats, dist)


def fold_single_rows(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with disjoint columns into one row."""
    cols = [c for f in frames for c in f.columns]
    stacked = None
    for f in frames:
        padded = f.select(*[F.col(c) if c in f.columns else F.lit(None).alias(c) for c in cols])
        stacked = padded if stacked is None else stacked.unionByName(padded, allowMissingColumns=True)
    types = {f.name: f.dataType for fr in frames for f in fr.schema.fields}
    return stacked.agg(*[F.first(F.col(c), ignorenulls=True).cast(types[c]).alias(c) for c in cols])


def customer_base(staged: DataFrame, scores: DataFrame, as_of) -> DataFrame:
    """Valid, active staged customers with age, tenure, segment and score."""
    today = date_lit(as_date(as_of))
    cur = current_bureau_score(scores)
    s = staged.filter((F.col("data_quality_flag") == "VALID") & (F.col("account_status") == "Active"))
    age = years_between(today, "date_of_birth")
    return s.join(cur, "customer_id", "left").select(
        "customer_id", "first_name", "last_name", "customer_since", "account_status",
        customer_segment(age).alias("customer_segment"),
        years_between(today, "customer_since").alias("customer_tenure_years"),
        age.alias("customer_age"),
        "credit_score", F.col("risk_category").alias("bureau_risk_category"),
    )


def risk_window(raw: DataFrame, as_of, rules: RiskRules = RISK) -> DataFrame:
    """Deduplicated transactions of the behaviour look-back."""
    first = add_months(as_date(as_of), -rules.behaviour_months)
    return transactions_in_window(raw, first_day=first, as_of=as_of)


def transaction_behavior(txns: DataFrame, as_of, rules: RiskRules = RISK) -> DataFrame:
    """Each customer's last twelve months: volumes, credits, debits,
    volatility, channel use, after-hours, recent and large activity."""
    today = as_date(as_of)
    first = add_months(today, -rules.behaviour_months)
    recent_first = today - _dt.timedelta(days=rules.recent_days)
    w = txns.filter((F.col("transaction_date") >= date_lit(first))
                    & (F.col("transaction_timestamp") <= ts_lit(as_of)))
    a = F.col("amount")
    hour = F.hour("transaction_timestamp")
    recent = F.col("transaction_date") >= date_lit(recent_first)
    zero = F.lit(0).cast("decimal(25,2)")
    return w.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(F.sum(F.when(a > 0, a)), zero).alias("total_credits"),
        F.coalesce(F.sum(F.when(a < 0, -a)), zero).alias("total_debits"),
        mean_of(a).alias("avg_transaction_amount"),
        F.stddev_samp(a).alias("transaction_volatility"),
        F.count_if(F.col("channel") == "ATM").alias("atm_usage"),
        F.count_if(F.col("channel") == "Online").alias("online_usage"),
        F.count_if(F.col("channel") == "Mobile").alias("mobile_usage"),
        F.count_if(F.col("channel") == "Branch").alias("branch_usage"),
        F.count_if((hour >= 22) | (hour <= 5)).alias("after_hours_transactions"),
        F.count_if(recent).alias("recent_transactions"),
        F.coalesce(F.sum(F.when(recent & (a > 0), a)), zero).alias("recent_credits"),
        F.count_if(F.abs(a) > rules.large_amount).alias("large_transactions"),
        F.max(F.abs(a)).alias("largest_transaction"),
    )


def risk_tiers(base: DataFrame, behavior: DataFrame) -> DataFrame:
    """Five tiers per base customer; behaviour is left-joined, so a customer
    without transactions gets the worst behaviour, activity and channel tiers."""
    j = base.join(behavior, "customer_id", "left")
    used = sum((F.coalesce(F.col(c), F.lit(0)) > 0).cast("int")
               for c in ("online_usage", "mobile_usage", "atm_usage", "branch_usage"))
    channel = ladder([(used >= 3, 1), (used == 2, 2),
                      (F.coalesce(F.col("total_transactions"), F.lit(0)) > 0, 3)], 5).cast("int")
    return j.select(
        "*",
        credit_risk_tier("credit_score").alias("credit_risk_tier"),
        tenure_risk_tier("customer_tenure_years").alias("tenure_risk_tier"),
        behavior_risk_tier("transaction_volatility").alias("behavior_risk_tier"),
        activity_risk_tier("recent_transactions").alias("activity_risk_tier"),
        channel.alias("channel_risk_tier"),
    )


def last_transaction_dates(raw: DataFrame, as_of) -> DataFrame:
    """Latest calendar date of each customer's transactions (one per id, its
    latest copy) at or before as_of, over the whole history. Only the
    customer and date of each id move, except for ids delivered several times."""
    latest = latest_columns(raw, ["customer_id", "transaction_date"])
    return latest.filter(F.col("transaction_date") <= ts_lit(as_of)).groupBy("customer_id") \
        .agg(F.to_date(F.max("transaction_date")).alias("last_transaction_date"))


def customer_risk_profile(base: DataFrame, behavior: DataFrame, last_dates: DataFrame,
                          as_of) -> DataFrame:
    """Composite of the five tiers, a final category and ordered risk factors."""
    t = risk_tiers(base, behavior).join(last_dates, "customer_id", "left")
    composite = (F.col("credit_risk_tier") + F.col("tenure_risk_tier") + F.col("behavior_risk_tier")
                 + F.col("activity_risk_tier") + F.col("channel_risk_tier")).cast("int")
    return t.withColumn("composite_risk_score", composite).select(
        *[c for c in PROFILE_COLUMNS if c not in ("composite_risk_score", "final_risk_category",
                                                  "risk_factors", "scored_at")],
        "composite_risk_score",
        final_risk_category("composite_risk_score").alias("final_risk_category"),
        flag_list([
            (F.col("credit_risk_tier") >= 5, "LOW_CREDIT_SCORE"),
            (F.col("tenure_risk_tier") >= 4, "NEW_CUSTOMER"),
            (F.col("behavior_risk_tier") >= 4, "VOLATILE_TRANSACTIONS"),
            (F.col("activity_risk_tier") >= 4, "LOW_ACTIVITY"),
            (F.col("channel_risk_tier") >= 4, "LIMITED_CHANNEL_USAGE"),
        ]).alias("risk_factors"),
        ts_lit(as_of).alias("scored_at"),
    )


def recent_activity(txns: DataFrame, as_of, rules: RiskRules = RISK) -> DataFrame:
    """Each customer's last 24 hours: count, large count, last time, merchant
    variety and amount volatility."""
    end = as_timestamp(as_of)
    start = end - _dt.timedelta(hours=rules.live_window_hours)
    w = txns.filter(F.col("transaction_timestamp").between(ts_lit(start), ts_lit(end)))
    a = F.col("amount")
    return w.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count_24h"),
        F.count_if(F.abs(a) > rules.live_large_amount).alias("large_transactions"),
        F.max("transaction_timestamp").alias("last_transaction_date"),
        F.count_distinct("merchant_category").alias("merchant_diversity"),
        F.stddev_samp(a).alias("amount_volatility"),
    )


def live_window(raw: DataFrame, as_of, rules: RiskRules = RISK) -> DataFrame:
    end = as_timestamp(as_of)
    return transactions_in_window(raw, since_ts=end - _dt.timedelta(hours=rules.live_window_hours),
                                  as_of=end)


def customer_risk_live(staged: DataFrame, scores: DataFrame, activity: DataFrame, as_of) -> DataFrame:
    """0-100 points for every active customer from score and last-24-hour
    behaviour, with category, utilisation proxy and factors."""
    cur = current_bureau_score(scores).select("customer_id", "credit_score")
    s = staged.filter(F.col("account_status") == "Active").select("customer_id")
    j = s.join(cur, "customer_id", "left").join(activity, "customer_id", "left")
    score = F.col("credit_score")
    large = F.col("large_transactions")
    vol = F.col("amount_volatility")
    count = F.coalesce(F.col("transaction_count_24h"), F.lit(0))
    points = (ladder([(score < 600, 40), (score < 700, 20)], 0)
              + ladder([(large > 3, 30), (large > 1, 15)], 0)
              + ladder([(vol > 2000, 20), (vol > 1000, 10)], 0)
              + ladder([(count > 20, 10), (count == 0, 15)], 0)).cast("int")
    j = j.withColumn("risk_score", points)
    return j.select(
        "customer_id", "risk_score",
        live_risk_category("risk_score").alias("risk_category"),
        "last_transaction_date",
        large.alias("suspicious_activity_count"),
        F.when(score > 0, round_half_up(vol / score * 100, 2)).alias("credit_utilization"),
        flag_list([
            (F.col("risk_score") >= 40, "LOW_CREDIT_SCORE"),
            (large > 1, "LARGE_TRANSACTIONS"),
            (vol > 1000, "HIGH_VOLATILITY"),
            (count > 15, "HIGH_FREQUENCY"),
        ]).alias("risk_factors"),
        ts_lit(as_of).alias("scored_at"),
    )


def credit_band_migration(scores: DataFrame) -> DataFrame:
    """Moves of bureau scores between risk bands, per month.

    A customer's scores at one bureau form a series with one score a month, the
    latest. Each is compared with the one before it, however long ago. Repeated
    deliveries change nothing; a bureau's name counts without case and padding.
    """
    monthly = scores.where("credit_score is not null").groupBy(
        "customer_id", F.upper(F.trim("bureau_name")).alias("bureau"),
        F.trunc("score_date", "month").alias("score_month"),
    ).agg(F.max(F.struct("score_date", "credit_score"))["credit_score"].alias("score"))
    before = F.lag("score").over(Window.partitionBy("customer_id", "bureau").orderBy("score_month"))
    moves = monthly.withColumn("before", before).where("before is not null")
    return moves.groupBy("score_month", bureau_risk_band("before").alias("from_band"),
                         bureau_risk_band("score").alias("to_band")).agg(
        F.count(F.lit(1)).alias("series_count"), F.avg(F.col("score") - F.col("before")).alias("average_change"))
