"""Business and operational reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankspark.functions.columns import (
    as_date, as_timestamp, date_lit, ladder, mean_of, round_half_up, ts_lit,
)
from bankspark.operators.risk import fold_single_rows
from bankspark.operators.stats import exact_percentile

TREND_KEYS = ["archive_year", "archive_month", "transaction_type", "merchant_category"]


def _trend_base(archive: DataFrame, as_of, years: int) -> DataFrame:
    return archive.filter(F.col("archive_year") >= as_date(as_of).year - years)


def transaction_trends(archive: DataFrame, as_of, years: int = 5) -> DataFrame:
    """Per year, month, type and category: count, total, mean, exact median
    and distinct customers, newest first. The year filter prunes archive
    partitions. The median uses the bucketed exact search, since one month and
    category can be a large share of all rows."""
    base = _trend_base(archive, as_of, years)
    a = F.col("amount")
    agg = base.groupBy(*TREND_KEYS).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(a).cast("decimal(25,2)").alias("total_amount"),
        mean_of(a).alias("avg_amount"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    med = exact_percentile(base, TREND_KEYS, "amount", 0.5, "median_amount")
    return agg.join(med, [agg[k].eqNullSafe(med[k]) for k in TREND_KEYS], "left").select(
        *[agg[k] for k in TREND_KEYS], "transaction_count", "total_amount", "avg_amount",
        "median_amount", "unique_customers",
    ).orderBy(F.desc("archive_year"), F.desc("archive_month"))


def transaction_trends_approx(archive: DataFrame, as_of, years: int = 5,
                              median_accuracy: int = 10000, sketch_lg_k: int = 14) -> DataFrame:
    """The trend report in one aggregate pass with sketches: a quantile
    sketch for the median (rank error at most n / median_accuracy) and an HLL
    sketch for distinct customers, exact for small counts."""
    base = _trend_base(archive, as_of, years)
    a = F.col("amount")
    return base.groupBy(*TREND_KEYS).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(a).cast("decimal(25,2)").alias("total_amount"),
        mean_of(a).alias("avg_amount"),
        F.percentile_approx(a.cast("double"), 0.5, median_accuracy).alias("median_amount"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", sketch_lg_k)).alias("unique_customers"),
    ).orderBy(F.desc("archive_year"), F.desc("archive_month"))


def performance_metrics(query_log: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Warehouse queries of the last ``days`` days, slowest first."""
    end = as_timestamp(as_of)
    start = end - _dt.timedelta(days=days)
    return query_log.filter(F.col("start_time").between(ts_lit(start), ts_lit(end))
                            & F.col("warehouse_name").isNotNull()) \
        .orderBy(F.col("execution_time").desc_nulls_last())


def _kpi(df: DataFrame, category: str, name: str, unit: str, value, total, updated) -> DataFrame:
    return df.agg(
        F.lit(category).alias("metric_category"), F.lit(name).alias("metric_name"),
        value.cast("double").alias("metric_value"), F.lit(unit).alias("unit"),
        total.cast("long").alias("total_records"), updated.alias("last_updated"))


def operational_dashboard(staged: DataFrame, profile: DataFrame, anomalies: DataFrame,
                          query_log: DataFrame, metering: DataFrame, as_of) -> DataFrame:
    """Six KPI rows: quality, customer-load runtime, query time, credits,
    high-risk customers and fraud alerts. Each is one global aggregate."""
    end = as_timestamp(as_of)
    now = ts_lit(end)

    def within(col: str, delta: _dt.timedelta):
        return F.col(col).between(ts_lit(end - delta), now)

    week, day = _dt.timedelta(days=7), _dt.timedelta(days=1)
    valid = F.count_if(F.col("data_quality_flag") == "VALID")
    etl = query_log.filter(within("start_time", week) & F.col("query_text").contains("PROCESS_CUSTOMER_DATA"))
    sysq = query_log.filter(within("start_time", day) & F.col("warehouse_name").isNotNull())
    cost = metering.filter(within("start_time", day))
    alerts = anomalies.filter(F.col("fraud_risk_level").isin("HIGH_RISK", "MEDIUM_RISK")
                              & within("transaction_timestamp", day))
    rows = [
        _kpi(staged, "Data Quality", "Customer Data Quality %", "%",
             round_half_up(valid * 100 / F.count(F.lit(1)), 2), F.count(F.lit(1)), now),
        _kpi(etl, "ETL Performance", "Average ETL Runtime (min)", "minutes",
             round_half_up(F.avg("execution_time") / 60000, 2), F.count(F.lit(1)), F.max("start_time")),
        _kpi(sysq, "System Performance", "Average Query Time (sec)", "seconds",
             round_half_up(F.avg("execution_time") / 1000, 2), F.count(F.lit(1)), F.max("start_time")),
        _kpi(cost, "Cost Management", "Daily Credits Used", "credits",
             F.round(F.sum("credits_used"), 2), F.count_distinct("warehouse_name"), F.max("start_time")),
        _kpi(profile, "Business Metrics", "High Risk Customers", "count",
             F.count_if(F.col("final_risk_category").isin("HIGH", "VERY_HIGH")), F.count(F.lit(1)), now),
        _kpi(alerts, "Security", "Fraud Alerts (24h)", "alerts",
             F.count(F.lit(1)), F.count_distinct("customer_id"), now),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def platform_health_check(staged: DataFrame, loads: DataFrame, query_log: DataFrame, as_of,
                          max_age_hours: int = 2, min_valid_pct: float = 95.0,
                          max_mean_seconds: float = 30.0) -> DataFrame:
    """One health verdict from data freshness, data quality and last-hour
    query latency. ``loads`` holds the loaded_at values of the customer feeds."""
    end = as_timestamp(as_of)
    now = ts_lit(end)
    fresh = loads.filter(F.col("loaded_at") <= now).agg(F.max("loaded_at").alias("last_data_load"))
    quality = staged.agg(F.count(F.lit(1)).alias("total_customer_records"),
                         F.count_if(F.col("data_quality_flag") == "VALID").alias("_valid"))
    recent = query_log.filter(F.col("start_time").between(ts_lit(end - _dt.timedelta(hours=1)), now)
                              & F.col("warehouse_name").isNotNull()) \
        .agg(F.count(F.lit(1)).alias("queries_last_hour"),
             round_half_up(F.avg("execution_time") / 1000, 2).alias("avg_query_time_seconds"))
    one = fold_single_rows(fresh, quality, recent)
    fresh_ok = F.col("last_data_load") >= ts_lit(end - _dt.timedelta(hours=max_age_hours))
    quality_ok = F.col("_valid") * 100 >= F.col("total_customer_records") * min_valid_pct
    speed_ok = F.col("avg_query_time_seconds") <= max_mean_seconds
    f = F.when(fresh_ok, "HEALTHY").otherwise("STALE")
    q = F.when(quality_ok, "HEALTHY").otherwise("DEGRADED")
    p = F.when(speed_ok, "HEALTHY").otherwise("SLOW")
    return one.select(
        f.alias("data_freshness_status"), q.alias("data_quality_status"),
        p.alias("query_performance_status"),
        ladder([(fresh_ok & quality_ok & F.coalesce(speed_ok, F.lit(False)), "HEALTHY"),
                (~F.coalesce(fresh_ok, F.lit(False)) | ~F.coalesce(quality_ok, F.lit(False)),
                 "DEGRADED")], "WARNING").alias("overall_platform_health"),
        "total_customer_records", "last_data_load", "avg_query_time_seconds",
        F.coalesce(F.col("queries_last_hour"), F.lit(0)).cast("long").alias("queries_last_hour"),
        now.alias("health_check_time"),
    )


def monthly_volume_by_region_channel(facts: DataFrame, customer_dim: DataFrame,
                                     channels: DataFrame) -> DataFrame:
    """Monthly volume by the region of the fact's customer version and channel.

    Facts are first reduced to one row per (month, customer key, channel key,
    customer): the join to the dimension then carries partial sums instead of
    fact rows, and the distinct-customer count needs no second pass over facts.
    """
    pre = facts.groupBy(F.year("transaction_date").alias("year_number"),
                        F.month("transaction_date").alias("month_number"),
                        "customer_key", "channel_key", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("credit_amount").alias("_c"),
        F.sum("debit_amount").alias("_d"))
    regions = customer_dim.select("customer_key", "region")
    chan = F.broadcast(channels.select("channel_key", "channel_name"))
    j = pre.join(regions, "customer_key", "left").join(chan, "channel_key", "left")
    return j.groupBy(
        "year_number", "month_number",
        F.coalesce(F.col("region"), F.lit("Unknown")).alias("region"),
        F.coalesce(F.col("channel_name"), F.lit("Unknown")).alias("channel_name"),
    ).agg(
        F.sum("_n").alias("transaction_count"),
        F.sum("_c").cast("decimal(25,2)").alias("total_credits"),
        F.sum("_d").cast("decimal(25,2)").alias("total_debits"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def fiscal_business_day_volume(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Business-day against other-day volume per fiscal quarter. Facts are
    reduced to one row per day before the join to the (date-bounded) calendar."""
    per_day = facts.groupBy("date_key", "transaction_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("debit_amount").alias("_d"))
    cal = F.broadcast(calendar.select("date_key", "fiscal_year", "fiscal_quarter",
                                      "is_business_day", "is_holiday"))
    j = per_day.join(cal, "date_key", "inner")
    return j.groupBy("fiscal_year", "fiscal_quarter", "is_business_day").agg(
        F.sum("_n").alias("transaction_count"),
        F.count_distinct("transaction_date").alias("days_active"),
        F.sum("_d").cast("decimal(25,2)").alias("total_debits"),
        (F.sum("_n") / F.count_distinct("transaction_date")).cast("double").alias("avg_daily_count"),
        F.coalesce(F.sum(F.when(F.col("is_holiday"), F.col("_n"))), F.lit(0)).cast("long")
        .alias("holiday_transactions"),
    )


def high_risk_category_spend(facts: DataFrame, merchants: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Each customer's last-``days`` spending in high-risk categories and its
    share of all their debits."""
    first = as_date(as_of) - _dt.timedelta(days=days)
    w = facts.filter((F.col("transaction_date") >= date_lit(first))
                     & (F.col("transaction_timestamp") <= ts_lit(as_of)))
    risky = F.broadcast(merchants.filter(F.col("is_high_risk")).select("merchant_key",
                                                                      F.lit(True).alias("_hr")))
    j = w.join(risky, "merchant_key", "left")
    hr = F.coalesce(F.col("_hr"), F.lit(False))
    out = j.groupBy("customer_id").agg(
        F.count_if(hr).alias("high_risk_count"),
        F.coalesce(F.sum(F.when(hr, F.col("debit_amount"))), F.lit(0)).cast("decimal(25,2)")
        .alias("high_risk_debits"),
        F.sum("debit_amount").cast("decimal(25,2)").alias("total_debits"),
    ).filter(F.col("high_risk_count") > 0)
    return out.withColumn(
        "high_risk_share",
        F.when(F.col("total_debits") != 0,
               F.col("high_risk_debits").cast("double") / F.col("total_debits").cast("double")))


def warehouse_credit_usage(metering: DataFrame, monthly_budget: float = 100.0,
                           notify_share: float = 0.75, suspend_share: float = 0.90) -> DataFrame:
    """Daily credits per warehouse against the month-to-date budget."""
    daily = metering.groupBy(F.to_date("start_time").alias("usage_date"), "warehouse_name") \
        .agg(F.sum("credits_used").cast("decimal(28,6)").alias("credits_used"))
    per_day = daily.groupBy("usage_date").agg(F.sum("credits_used").alias("_day"))
    w = Window.partitionBy(F.trunc("usage_date", "month")).orderBy("usage_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mtd = per_day.select("usage_date", F.sum("_day").over(w).cast("decimal(28,6)")
                         .alias("month_to_date_credits"))
    j = daily.join(mtd, "usage_date", "left")
    m = F.col("month_to_date_credits")
    return j.select(
        "usage_date", "warehouse_name", "credits_used", "month_to_date_credits",
        ladder([(m >= F.lit(suspend_share * monthly_budget), "SUSPEND"),
                (m >= F.lit(notify_share * monthly_budget), "NOTIFY")], "OK").alias("budget_status"))


# Labels of the business view.
STATUS_LABELS = {"Active": "🟢 Active", "Inactive": "🟡 Inactive"}
RISK_LEVEL_LABELS = {"LOW": "🟢 Low Risk", "MEDIUM": "🟡 Medium Risk", "HIGH": "🟠 High Risk",
                     "VERY_HIGH": "🔴 Very High Risk"}
CREDIT_RATINGS = [(800, "⭐ Excellent (800+)"), (750, "🟢 Very Good (750-799)"),
                  (700, "🟡 Good (700-749)"), (650, "🟠 Fair (650-699)"), (600, "🔴 Poor (600-649)")]


def customer_insights(profile: DataFrame, as_of) -> DataFrame:
    """The risk profile for business users, with readable labels."""
    today = date_lit(as_date(as_of))
    status = F.col("account_status")
    n = F.coalesce(F.col("total_transactions"), F.lit(0))
    score = F.col("credit_score")
    tenure = F.col("customer_tenure_years")
    days = F.datediff(today, F.col("last_transaction_date"))
    return profile.select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        F.col("customer_age").alias("age"),
        F.col("customer_segment").alias("banking_segment"),
        (F.year(today) - F.year("customer_since")).cast("int").alias("years_as_customer"),
        "account_status",
        ladder([(status == k, v) for k, v in STATUS_LABELS.items()],
               F.concat(F.lit("🔴 "), status)).alias("status_indicator"),
        n.cast("long").alias("total_transactions"),
        round_half_up(F.coalesce(F.col("avg_transaction_amount"), F.lit(0.0)), 2).alias("average_transaction"),
        F.coalesce(F.col("recent_transactions"), F.lit(0)).cast("long").alias("recent_transactions"),
        ladder([(F.col("final_risk_category") == k, v) for k, v in RISK_LEVEL_LABELS.items()],
               "❓ Not Assessed").alias("risk_level"),
        F.col("composite_risk_score").alias("risk_score"),
        ladder([(n > 50, "Heavy User"), (n > 20, "Regular User"), (n > 5, "Light User")],
               "Minimal User").alias("usage_category"),
        ladder([(score >= t, label) for t, label in CREDIT_RATINGS],
               "❌ Very Poor (<600)").alias("credit_rating"),
        F.when(tenure > 0, round_half_up(n / tenure, 1)).otherwise(F.lit(0.0)).cast("double")
        .alias("transactions_per_year"),
        ladder([(days <= 7, "🟢 This Week"), (days <= 30, "🟡 This Month"),
                (days <= 90, "🟠 Last 3 Months")], "🔴 Over 3 Months Ago").alias("last_activity"),
        F.col("scored_at").alias("data_last_updated"),
    )


def summary_report(staged: DataFrame, clustered: DataFrame, profile: DataFrame,
                   anomalies: DataFrame) -> DataFrame:
    """Four headline counts. Only HIGH counts as high risk here."""
    parts = [
        staged.agg(F.lit("Total Customers Processed").alias("metric"),
                   F.count_if(F.col("data_quality_flag") == "VALID").alias("value")),
        clustered.agg(F.lit("Total Transactions Analyzed").alias("metric"),
                      F.count(F.lit(1)).alias("value")),
        profile.agg(F.lit("High Risk Customers Identified").alias("metric"),
                    F.count_if(F.col("final_risk_category") == "HIGH").alias("value")),
        anomalies.agg(F.lit("Anomalous Transactions Detected").alias("metric"),
                      F.count(F.lit(1)).alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", F.col("value").cast("long").alias("value"))


#: A customer id that is not part of a longer word.
CUSTOMER_MENTION = r"(?<![A-Za-z0-9_])CUST_[0-9]{9}(?![A-Za-z0-9_])"


def customer_access_audit(query_log: DataFrame) -> DataFrame:
    """Who looked up which customer, how often and when: one row per customer id
    named in a query's text and user. A query counts once per customer it names."""
    named = query_log.where(F.col("query_text").contains("CUST_")).select(
        "user_name", "start_time", F.explode(F.array_distinct(
            F.regexp_extract_all("query_text", F.lit(CUSTOMER_MENTION), F.lit(0)))).alias("customer_id"))
    return named.groupBy("customer_id", "user_name").agg(
        F.count(F.lit(1)).alias("query_count"), F.min("start_time").alias("first_access"),
        F.max("start_time").alias("last_access"))


def restricted_customer_activity(txns: DataFrame, dimension: DataFrame) -> DataFrame:
    """Activity in each customer version that was suspended or closed.

    A transaction belongs to the version in force on its day. ``txns`` holds one
    row per transaction (customer_id, transaction_date, amount). They are summed up
    by customer and day before the join, so a busy customer brings one row a day.
    """
    a = F.col("amount")
    daily = txns.groupBy("customer_id", F.to_date("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(a > 0, a)).alias("credits"),
        F.sum(F.when(a < 0, -a)).alias("debits"), F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last"))
    versions = dimension.where(F.col("account_status").isin("Suspended", "Closed")).select(
        "customer_id", "effective_date", "expiration_date", "account_status")
    inside = daily.join(versions, "customer_id").where("day >= effective_date and day < expiration_date")

    def total(column: str) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(25,2)")

    return inside.groupBy(*versions.columns).agg(
        F.sum("n").alias("transaction_count"), total("credits").alias("total_credits"),
        total("debits").alias("total_debits"), F.min("first").alias("first_transaction"),
        F.max("last").alias("last_transaction"))
