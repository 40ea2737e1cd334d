"""Fraud detection: customer baselines, velocity, anomaly signals and alerts.

``txns`` is a deduplicated analysis frame (``dedupe.analysis_transactions``),
whole or already cut to a window that covers the operator's own: each operator
applies its window itself. ``fraud_window`` gives the smallest such frame.
``as_of`` replaces the wall clock everywhere, so a rerun at the same ``as_of``
gives the same rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankspark.functions.columns import (
    as_date, as_timestamp, day_of_week_sunday0, flag_list, ladder, mean_of, small_side_key, ts_lit,
)
from bankspark.functions.rules import FRAUD, FraudRules
from bankspark.operators.dedupe import transactions_in_window
from bankspark.operators.stats import exact_percentile, trailing_activity

ANOMALY_COLUMNS = [
    "transaction_id", "customer_id", "transaction_date", "transaction_timestamp", "amount",
    "merchant_category", "channel", "description", "transaction_hour", "amount_z_score",
    "time_anomaly_score", "velocity_anomaly_score", "large_transaction_flag",
    "weekend_anomaly_flag", "composite_anomaly_score", "fraud_risk_level", "alert_flags",
    "transactions_last_hour", "transactions_last_24h", "amount_last_24h", "analyzed_at",
]


def fraud_window(raw: DataFrame, as_of, rules: FraudRules = FRAUD, only: Column | None = None) -> DataFrame:
    """Deduplicated transactions of the longest look-back the fraud operators use."""
    days = max(rules.baseline_days, rules.velocity_days)
    return transactions_in_window(raw, first_day=as_date(as_of) - _dt.timedelta(days=days),
                                  as_of=as_of, only=only)


def _window(txns: DataFrame, as_of, days: int) -> DataFrame:
    first = as_date(as_of) - _dt.timedelta(days=days)
    return txns.filter((F.col("transaction_date") >= F.lit(first.isoformat()).cast("date"))
                       & (F.col("transaction_timestamp") <= ts_lit(as_of)))


def customer_baselines(txns: DataFrame, as_of, rules: FraudRules = FRAUD) -> DataFrame:
    """Each customer's spending baseline over the last ``baseline_days`` days.

    Customers with fewer than ``baseline_min_count`` rows drop out. Means and
    the 95th percentile are of signed amounts; the typical hour is the modal
    hour, ties to the lowest. Everything is a map-side-combinable aggregate
    except the percentile, which uses the bucketed exact search.
    """
    return baseline_statistics(_window(txns, as_of, rules.baseline_days), rules)


def baseline_statistics(rows: DataFrame, rules: FraudRules) -> DataFrame:
    w = rows.withColumn("_hour", F.hour("transaction_timestamp"))
    a = F.col("amount")
    base = w.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("baseline_transaction_count"),
        mean_of(a).alias("avg_amount"),
        F.stddev_samp(a).alias("stddev_amount"),
        mean_of(F.when(a > 0, a)).alias("avg_credit_amount"),
        mean_of(F.when(a < 0, -a)).alias("avg_debit_amount"),
        F.count_distinct("merchant_category").alias("typical_merchant_diversity"),
        F.count_distinct("channel").alias("typical_channel_diversity"),
    ).filter(F.col("baseline_transaction_count") >= rules.baseline_min_count)
    hours = w.groupBy("customer_id", "_hour").agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy("customer_id").agg(
            F.max(F.struct(F.col("_n"), (-F.col("_hour")).alias("_neg_hour"))).alias("_m")) \
        .select("customer_id", (-F.col("_m._neg_hour")).cast("int").alias("typical_hour"))
    p95 = exact_percentile(w, ["customer_id"], "amount", 0.95, "pct_95_amount")
    return base.join(hours, "customer_id", "left").join(p95, "customer_id", "left").select(
        "customer_id", "avg_amount", "stddev_amount", "pct_95_amount",
        "baseline_transaction_count", "avg_credit_amount", "avg_debit_amount", "typical_hour",
        "typical_merchant_diversity", "typical_channel_diversity",
    )


def velocity_features(txns: DataFrame, as_of, rules: FraudRules = FRAUD) -> DataFrame:
    """Each transaction of the last ``velocity_days`` days with its customer's
    trailing 1-hour and 24-hour activity, counted over window rows only."""
    window = _window(txns, as_of, rules.velocity_days)
    return described(trailing_features(window), window)


def described(rows: DataFrame, txns: DataFrame) -> DataFrame:
    """``rows`` with the free text of their transactions, after ``channel``.

    Texts can be long, so the computations leave them behind and only the rows
    of a result fetch them.
    """
    at = rows.columns.index("channel") + 1
    return rows.join(txns.select("transaction_id", "description"), "transaction_id") \
        .select(*rows.columns[:at], "description", *rows.columns[at:])


def trailing_features(rows: DataFrame) -> DataFrame:
    w = rows.withColumn("transaction_amount", F.abs("amount"))
    carried = ["customer_id", "transaction_timestamp", "amount", "merchant_category", "channel",
               "transaction_amount"]
    act = trailing_activity(w.withColumn("row_id", F.col("transaction_id")), "customer_id",
                            "transaction_timestamp", "transaction_amount", "merchant_category",
                            payload=carried)
    return act.select(
        F.col("row_id").alias("transaction_id"), *carried[:-1], "transaction_amount",
        F.hour("transaction_timestamp").alias("transaction_hour"),
        day_of_week_sunday0("transaction_timestamp").alias("day_of_week"),
        F.col("count_short").alias("transactions_last_hour"),
        F.col("count_long").alias("transactions_last_24h"),
        F.col("sum_long").cast("decimal(25,2)").alias("amount_last_24h"),
        F.col("distinct_long").alias("unique_merchants_24h"),
    )


def _signals(velocity: DataFrame, baselines: DataFrame, rules: FraudRules) -> DataFrame:
    v, b = velocity.alias("v"), baselines.alias("b")
    j = v.join(b, F.col("v.customer_id") == small_side_key("b.customer_id"), "inner")
    amt = F.col("v.amount").cast("double")
    z = F.when(F.col("b.stddev_amount") > 0,
               F.abs(amt - F.col("b.avg_amount")) / F.col("b.stddev_amount")) \
        .otherwise(F.when(amt.isNotNull(), F.lit(0.0)))
    hour = F.col("v.transaction_hour")
    lo, hi = rules.night_hours
    time_score = ladder([(hour.between(lo, hi), 3),
                         (F.abs(hour - F.col("b.typical_hour")) > rules.hour_distance, 2)], 0)
    h1, h24 = F.col("v.transactions_last_hour"), F.col("v.transactions_last_24h")
    velocity_score = ladder([(h1 >= 5, 3), (h1 >= 3, 2), (h24 >= 20, 2), (h24 >= 15, 1)], 0)
    large = F.when(F.abs(amt) > rules.large_vs_p95 * F.col("b.pct_95_amount"), 1).otherwise(0)
    weekend = F.when(F.col("v.day_of_week").isin(0, 6)
                     & (F.abs(amt) > rules.weekend_vs_mean * F.col("b.avg_amount")), 1).otherwise(0)
    return j.select(
        "v.*",
        z.alias("_z"),
        large.cast("int").alias("large_transaction_flag"),
        time_score.cast("int").alias("time_anomaly_score"),
        velocity_score.cast("int").alias("velocity_anomaly_score"),
        weekend.cast("int").alias("weekend_anomaly_flag"),
    )


def anomaly_signals(txns: DataFrame, as_of, rules: FraudRules = FRAUD) -> DataFrame:
    """Five signals per recent transaction of a customer with a baseline."""
    velocity = trailing_features(_window(txns, as_of, rules.velocity_days))
    s = _signals(velocity, customer_baselines(txns, as_of, rules), rules)
    return s.select("transaction_id", "customer_id", F.col("_z").alias("amount_z_score"),
                    "large_transaction_flag", "time_anomaly_score", "velocity_anomaly_score",
                    "weekend_anomaly_flag")


def score_anomalies(velocity: DataFrame, baselines: DataFrame, as_of, rules: FraudRules = FRAUD) -> DataFrame:
    """Composite score, risk level and ordered alert flags; keeps scores above 0."""
    s = _signals(velocity, baselines, rules)
    z = F.col("_z")
    z_points = ladder([(z > t, pts) for t, pts in rules.z_points], 0)
    composite = (z_points + F.col("time_anomaly_score") + F.col("velocity_anomaly_score")
                 + F.col("large_transaction_flag") + F.col("weekend_anomaly_flag")).cast("int")
    s = s.withColumn("composite_anomaly_score", composite) \
        .filter(F.col("composite_anomaly_score") > 0)
    c = F.col("composite_anomaly_score")
    return s.select(
        "transaction_id", "customer_id",
        F.to_date("transaction_timestamp").alias("transaction_date"),
        "transaction_timestamp", "amount", "merchant_category", "channel", "transaction_hour",
        F.round(z, 2).alias("amount_z_score"),
        "time_anomaly_score", "velocity_anomaly_score", "large_transaction_flag",
        "weekend_anomaly_flag", "composite_anomaly_score",
        ladder([(c >= rules.high_level, "HIGH_RISK"), (c >= rules.medium_level, "MEDIUM_RISK")],
               "LOW_RISK").alias("fraud_risk_level"),
        flag_list([
            (z > rules.outlier_z, "AMOUNT_OUTLIER"),
            (F.col("time_anomaly_score") >= 2, "TIME_ANOMALY"),
            (F.col("velocity_anomaly_score") >= 2, "VELOCITY_ALERT"),
            (F.col("large_transaction_flag") == 1, "LARGE_TRANSACTION"),
            (F.col("weekend_anomaly_flag") == 1, "WEEKEND_ANOMALY"),
        ]).alias("alert_flags"),
        "transactions_last_hour", "transactions_last_24h", "amount_last_24h",
        ts_lit(as_of).alias("analyzed_at"),
    )


def scored_transactions(txns: DataFrame, as_of, rules: FraudRules = FRAUD) -> DataFrame:
    """``transaction_anomalies`` unsorted and without free texts, for joins and aggregates."""
    return score_anomalies(trailing_features(_window(txns, as_of, rules.velocity_days)),
                           customer_baselines(txns, as_of, rules), as_of, rules)


def transaction_anomalies(txns: DataFrame, as_of, rules: FraudRules = FRAUD,
                          ordered: bool = True) -> DataFrame:
    """Recent transactions with a positive composite anomaly score, worst and
    newest first (the sort is only applied when ``ordered``)."""
    out = described(scored_transactions(txns, as_of, rules), txns)
    return out.orderBy(F.desc("composite_anomaly_score"), F.desc("transaction_timestamp")) if ordered else out


def of_recent_customers(txns: DataFrame, as_of, rules: FraudRules = FRAUD) -> DataFrame:
    """The transactions of customers who were active in the alert window. No other customer can raise an alert."""
    start = as_timestamp(as_of) - _dt.timedelta(hours=rules.alert_window_hours)
    recent = txns.filter(F.col("transaction_timestamp").between(ts_lit(start), ts_lit(as_of)))
    recent = recent.select(F.col("customer_id").alias("_recent")).distinct()
    return txns.join(recent, F.col("customer_id") == small_side_key("_recent"), "left_semi")


def fraud_alerts(anomalies: DataFrame, as_of, rules: FraudRules = FRAUD) -> DataFrame:
    """An alert for each medium or high anomaly of the last hour. The alert id
    is the MD5 of the transaction id, so a transaction always gets the same id."""
    end = as_timestamp(as_of)
    start = end - _dt.timedelta(hours=rules.alert_window_hours)
    return _alerts(anomalies.filter(F.col("transaction_timestamp").between(ts_lit(start), ts_lit(end))),
                   ts_lit(as_of), rules)


def _alerts(anomalies: DataFrame, created_at: Column, rules: FraudRules) -> DataFrame:
    c = F.col("composite_anomaly_score")
    return anomalies.filter(F.col("fraud_risk_level").isin("HIGH_RISK", "MEDIUM_RISK")).select(
        F.md5(F.col("transaction_id")).alias("alert_id"),
        "customer_id", "transaction_id",
        F.lit("FRAUD_SUSPICION").alias("alert_type"),
        ladder([(c >= rules.critical_alert, "CRITICAL"), (c >= rules.high_level, "HIGH")],
               "MEDIUM").alias("severity"),
        F.struct(
            F.col("amount").alias("transaction_amount"),
            c.alias("anomaly_score"),
            F.col("alert_flags").alias("risk_factors"),
            F.col("transaction_timestamp").alias("transaction_time"),
            F.col("description").alias("merchant"),
        ).alias("alert_details"),
        created_at.alias("created_at"),
    )


def alerts_on_arrival(txns: DataFrame, arrived: DataFrame, rules: FraudRules = FRAUD) -> DataFrame:
    """An alert for each medium or high anomaly among newly arrived transactions.

    ``txns`` holds the customers' transactions, ``arrived`` the new
    ``transaction_id`` values. Each transaction is judged by what its customer
    did in the ``baseline_days`` before its own day and in the 24 hours before
    it, so the alerts do not depend on how arrivals were cut into batches. An
    alert is dated by the arrival of its transaction.
    """
    new = txns.join(arrived, "transaction_id", "left_semi")
    days = new.select("customer_id", F.col("transaction_date").alias("_day")).distinct()
    # One baseline for each customer and day: the pair stands in for the customer.
    judged = F.concat_ws("@", "customer_id", F.date_format("_day", "yyyyMMdd"))
    # Each customer's judged days, at most those of the calendar. A transaction is repeated for those it counts for.
    judged_days = days.groupBy(F.col("customer_id").alias("_customer")).agg(F.collect_list("_day").alias("_days"))
    counts_for = F.filter("_days", lambda day: F.date_diff(day, "transaction_date").between(1, rules.baseline_days))
    past = txns.join(judged_days, F.col("customer_id") == small_side_key("_customer")).select(
        "customer_id", "transaction_timestamp", "amount", "merchant_category", "channel",
        F.explode(counts_for).alias("_day")).withColumn("customer_id", judged)
    recent = trailing_features(txns).join(arrived, "transaction_id", "left_semi") \
        .withColumn("_day", F.to_date("transaction_timestamp")).withColumn("customer_id", judged).drop("_day")
    anomalies = score_anomalies(recent, baseline_statistics(past, rules), _dt.datetime(1970, 1, 1), rules) \
        .drop("customer_id")
    dated = anomalies.join(new.select("transaction_id", "customer_id", "description", "loaded_at"), "transaction_id")
    return _alerts(dated, F.col("loaded_at"), rules)


# Analyst labels of the dashboard, in the order the reasons are tested.
RISK_LABELS = {"HIGH_RISK": "🔴 High Risk", "MEDIUM_RISK": "🟡 Medium Risk",
               "LOW_RISK": "🟠 Low Risk"}
REASON_LABELS = [("AMOUNT_OUTLIER", "💰 Unusual Amount"), ("TIME_ANOMALY", "⏰ Unusual Time"),
                 ("VELOCITY_ALERT", "⚡ High Frequency"),
                 ("LARGE_TRANSACTION", "📈 Large Transaction")]


def fraud_dashboard(anomalies: DataFrame, as_of) -> DataFrame:
    """Anomalies for analysts: masked customer id, labelled level, first reason."""
    level = F.col("fraud_risk_level")
    flags = F.col("alert_flags")
    first_flag = F.try_element_at(flags, F.lit(1))
    return anomalies.select(
        F.to_date(ts_lit(as_of)).alias("alert_date"),
        F.hour(ts_lit(as_of)).alias("alert_hour"),
        F.concat(F.left(F.col("customer_id"), F.lit(8)), F.lit("***")).alias("customer_id_masked"),
        "transaction_id",
        F.round("amount", 2).cast("decimal(15,2)").alias("amount"),
        F.col("merchant_category").alias("merchant_type"),
        F.col("channel").alias("transaction_channel"),
        ladder([(level == k, v) for k, v in RISK_LABELS.items()], F.lit(None).cast("string"))
        .alias("fraud_risk"),
        F.col("composite_anomaly_score").alias("anomaly_score"),
        ladder([(first_flag == k, v) for k, v in REASON_LABELS], "Multiple Factors")
        .alias("primary_alert_reason"),
        "transactions_last_hour",
        F.round("amount_last_24h", 2).cast("decimal(25,2)").alias("total_amount_24h"),
        ts_lit(as_of).alias("alert_time"),
    )


def high_risk_watchlist(live_risk: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Customers at HIGH or CRITICAL live risk with medium or high anomalies."""
    flagged = anomalies.filter(F.col("fraud_risk_level").isin("HIGH_RISK", "MEDIUM_RISK")) \
        .groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("flagged_anomalies"),
            F.max("composite_anomaly_score").alias("max_anomaly_score"),
            F.max("transaction_timestamp").alias("last_anomaly_time"))
    risky = live_risk.filter(F.col("risk_category").isin("HIGH", "CRITICAL")) \
        .select("customer_id", "risk_score", "risk_category")
    return risky.join(flagged, "customer_id", "inner").select(
        "customer_id", "risk_score", "risk_category", "flagged_anomalies", "max_anomaly_score",
        "last_anomaly_time")
