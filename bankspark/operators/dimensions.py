"""Dimensions of the star schema.

Lookup keys are 1..n in listed order and never change; other surrogate keys
come from the natural key (``surrogate_key``), so they are stable across reruns
and need no global row numbering.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankspark.functions.columns import (
    OPEN_END_DATE, as_date, customer_version_key, date_key, date_lit, ladder, surrogate_key,
)
from bankspark.functions.masking import RESTRICTED_ROLE, mask_email, mask_phone
from bankspark.functions.rules import (
    age_group, customer_segment, region, score_risk_tier, tenure_category, years_between,
)
from bankspark.operators.risk import current_bureau_score
from bankspark.operators.staging import STAGED_COLUMNS

# Holidays by month-day, never shifted to an observed day.
HOLIDAYS = {"01-01": "New Year's Day", "07-01": "Canada Day",
            "12-25": "Christmas Day", "12-26": "Boxing Day"}

# Merchant categories in key order: (category, group, type, description, usual size).
MERCHANT_CATEGORIES = [
    ("Grocery", "Retail", "Essential", "What a household eats and uses up", "small, weekly"),
    ("Gas", "Automotive", "Essential", "Filling up a car", "small, weekly"),
    ("Restaurant", "Food Service", "Discretionary", "Meals that someone else cooked", "small, several a week"),
    ("Retail", "Shopping", "Discretionary", "Goods bought in a shop", "small to medium, monthly"),
    ("Healthcare", "Medical", "Essential", "Care, treatment and medicine", "medium, rare"),
    ("Entertainment", "Leisure", "Discretionary", "Tickets, games and subscriptions", "small, monthly"),
    ("ATM", "Banking", "Service", "Notes taken from or put into a machine", "medium, round amounts"),
    ("Online", "E-commerce", "Mixed", "Goods ordered on the web", "small to medium, weekly"),
    ("Transfer", "Banking", "Service", "Money moved between accounts", "medium to very large"),
    ("Payment", "Financial", "Service", "What is owed for bills and loans", "medium to large, monthly"),
    ("Cash Advance", "Financial", "Credit", "Cash borrowed on a card", "medium, a sign of strain"),
    ("Gaming", "Entertainment", "High Risk", "Stakes in games of chance", "any size, in bursts"),
    ("Crypto", "Financial", "High Risk", "Coins bought on an exchange", "medium to very large, in bursts"),
]
HIGH_RISK_CATEGORIES = ("Cash Advance", "Gaming", "Crypto")

# Channels in key order: (name, type, self-service, assisted, availability).
CHANNELS = [
    ("ATM", "Physical", True, False, "24/7"),
    ("Online", "Digital", True, False, "24/7"),
    ("Mobile", "Digital", True, False, "24/7"),
    ("Branch", "Physical", False, True, "Business Hours"),
    ("Phone", "Voice", False, True, "Extended Hours"),
    ("Call Center", "Voice", False, True, "24/7"),
]
CHANNEL_KEYS = {name: i + 1 for i, (name, *_rest) in enumerate(CHANNELS)}

CALENDAR_START = _dt.date(2019, 1, 1)
CALENDAR_END = _dt.date(2029, 12, 31)

CUSTOMER_DIM_COLUMNS = [
    "customer_key", "customer_id", "first_name", "last_name", "full_name", "email_masked",
    "phone_masked", "date_of_birth", "age_group", "customer_age", "address", "city", "province",
    "postal_code", "region", "customer_since", "customer_tenure_years", "tenure_category",
    "customer_segment", "account_status", "credit_score", "risk_category", "risk_tier",
    "effective_date", "expiration_date", "is_current",
]
SNAPSHOT_COLUMNS = [c for c in CUSTOMER_DIM_COLUMNS
                    if c not in ("customer_key", "effective_date", "expiration_date", "is_current")]
TRACKED_TEXT = ("first_name", "last_name", "customer_segment", "account_status", "risk_category")
TRACKED_NUMBER = ("credit_score",)


def calendar_dimension(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per day in [start, end] with week, month, quarter and year
    bounds, holidays, business days and an April fiscal year."""
    s, e = as_date(start), as_date(end)
    days = spark.range((e - s).days + 1).select(F.date_add(date_lit(s), F.col("id").cast("int")).alias("d"))
    d = F.col("d")
    month, year = F.month(d), F.year(d)
    dow = (F.dayofweek(d) - 1).cast("int")
    md = F.date_format(d, "MM-dd")
    holiday = ladder([(md == k, v) for k, v in HOLIDAYS.items()], F.lit(None).cast("string"))
    q_first = F.trunc(d, "quarter")
    fiscal_month = F.when(month >= 4, month - 3).otherwise(month + 9)
    weekend = dow.isin(0, 6)
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date_actual"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_of_week_name"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.date_sub(d, (F.dayofweek(d) + 5) % 7).alias("week_start_date"),
        F.date_add(F.date_sub(d, (F.dayofweek(d) + 5) % 7), 6).alias("week_end_date"),
        month.alias("month_number"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("month_year"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        F.quarter(d).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d)).alias("quarter_name"),
        F.concat(year.cast("string"), F.lit("-Q"), F.quarter(d)).alias("quarter_year"),
        q_first.alias("first_day_of_quarter"),
        F.last_day(F.add_months(q_first, 2)).alias("last_day_of_quarter"),
        year.alias("year_number"),
        F.trunc(d, "year").alias("first_day_of_year"),
        F.make_date(year, F.lit(12), F.lit(31)).alias("last_day_of_year"),
        weekend.alias("is_weekend"),
        holiday.isNotNull().alias("is_holiday"),
        (~weekend & holiday.isNull()).alias("is_business_day"),
        holiday.alias("holiday_name"),
        F.when(month >= 4, year + 1).otherwise(year).cast("int").alias("fiscal_year"),
        F.ceil(fiscal_month / 3).cast("int").alias("fiscal_quarter"),
        fiscal_month.cast("int").alias("fiscal_month"),
    )


def time_of_day_dimension(spark: SparkSession) -> DataFrame:
    """The 96 quarter hours of a day."""
    q = spark.range(96).select(F.col("id").cast("int").alias("k"))
    h = (F.col("k") / 4).cast("int")
    return q.select(
        F.col("k").alias("time_key"),
        h.alias("hour_24"),
        F.when(h == 0, 12).when(h <= 12, h).otherwise(h - 12).cast("int").alias("hour_12"),
        ((F.col("k") % 4) * 15).cast("int").alias("minute"),
        F.when(h < 12, "AM").otherwise("PM").alias("am_pm"),
        ladder([(h.between(6, 11), "Morning"), (h.between(12, 17), "Afternoon"),
                (h.between(18, 21), "Evening")], "Night").alias("time_period"),
        F.when(h.between(9, 17), "Business Hours").otherwise("After Hours").alias("business_hours"),
    )


def merchant_dimension(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, c, g, t, c in HIGH_RISK_CATEGORIES, desc, rng)
            for i, (c, g, t, desc, rng) in enumerate(MERCHANT_CATEGORIES)]
    schema = T.StructType([
        T.StructField("merchant_key", T.LongType()), T.StructField("merchant_category", T.StringType()),
        T.StructField("category_group", T.StringType()), T.StructField("category_type", T.StringType()),
        T.StructField("is_high_risk", T.BooleanType()),
        T.StructField("category_description", T.StringType()),
        T.StructField("typical_transaction_range", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def channel_dimension(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, *c) for i, c in enumerate(CHANNELS)]
    schema = T.StructType([
        T.StructField("channel_key", T.LongType()), T.StructField("channel_name", T.StringType()),
        T.StructField("channel_type", T.StringType()), T.StructField("is_self_service", T.BooleanType()),
        T.StructField("is_assisted", T.BooleanType()), T.StructField("availability_hours", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def customer_attributes(staged: DataFrame, scores: DataFrame, as_of) -> DataFrame:
    """Today's snapshot for the versioned dimension: valid staged customers
    with masked contacts, age, region, tenure, segment, current Equifax score
    and risk tier."""
    return snapshot_from_staged(staged.filter(F.col("data_quality_flag") == "VALID"),
                                current_bureau_score(scores), F.lit(as_date(as_of).isoformat()).cast("date"))


def snapshot_from_staged(valid: DataFrame, current_scores: DataFrame, today) -> DataFrame:
    """Snapshot columns of valid staged rows; ``today`` is a date column, so
    one call can build snapshots for many days at once."""
    j = valid.join(current_scores.select("customer_id", "credit_score", "risk_category"),
                   "customer_id", "left")
    age = years_between(today, "date_of_birth")
    tenure = years_between(today, "customer_since")
    full = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    return j.select(
        *[c for c in j.columns if c not in set(SNAPSHOT_COLUMNS) | set(STAGED_COLUMNS)],
        "customer_id", "first_name", "last_name",
        full.alias("full_name"),
        mask_email("email", RESTRICTED_ROLE).alias("email_masked"),
        mask_phone("phone", RESTRICTED_ROLE).alias("phone_masked"),
        "date_of_birth",
        age_group(age).alias("age_group"),
        age.alias("customer_age"),
        "address", "city", "province", "postal_code",
        region("province").alias("region"),
        "customer_since",
        tenure.alias("customer_tenure_years"),
        tenure_category(tenure).alias("tenure_category"),
        customer_segment(age).alias("customer_segment"),
        "account_status", "credit_score", "risk_category",
        score_risk_tier("credit_score").alias("risk_tier"),
    )


def tracked_signature(prefix: str = "") -> F.Column:
    """The tracked columns as one comparable struct; null equals '' (0 for the score)."""
    fields = [F.coalesce(F.col(f"{prefix}{c}"), F.lit("")).alias(c) for c in TRACKED_TEXT]
    fields += [F.coalesce(F.col(f"{prefix}{c}"), F.lit(0)).alias(c) for c in TRACKED_NUMBER]
    return F.struct(*fields)


@dataclass
class MergeResult:
    """The next dimension state, with a ``merge_action`` column naming what
    happened to each row: kept, history, expired, inserted or replaced."""
    tagged: DataFrame

    @property
    def dimension(self) -> DataFrame:
        return self.tagged.select(*CUSTOMER_DIM_COLUMNS)

    def counts(self) -> DataFrame:
        return self.tagged.agg(
            F.count_if(F.col("merge_action") == "expired").alias("versions_expired"),
            F.count_if(F.col("merge_action").isin("inserted", "replaced")).alias("versions_inserted"))


def empty_customer_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CUSTOMER_DIM_SCHEMA)


def scd2_merge(dim: DataFrame, snapshot: DataFrame, as_of) -> MergeResult:
    """Type-2 merge of today's snapshot into the customer dimension.

    Current versions and the snapshot meet in one full outer join on
    customer_id; each joined row expands to one or two output rows. History
    rows pass through untouched. Validity is [effective_date, expiration_date):
    a change on the day a version began replaces that version in place.
    """
    today = date_lit(as_date(as_of))
    cur = dim.filter(F.col("is_current")).alias("c")
    hist = dim.filter(~F.col("is_current")).select(*CUSTOMER_DIM_COLUMNS,
                                                   F.lit("history").alias("merge_action"))
    snap = snapshot.select(*SNAPSHOT_COLUMNS).alias("s")
    j = cur.join(snap, F.col("c.customer_id") == F.col("s.customer_id"), "full")
    has_c, has_s = F.col("c.customer_id").isNotNull(), F.col("s.customer_id").isNotNull()
    changed = has_c & has_s & (tracked_signature("c.") != tracked_signature("s."))
    same_day = F.col("c.effective_date") == today

    def version(side: str, eff, exp, current, action: str) -> F.Column:
        cols = [F.col(f"{side}.{c}").alias(c) for c in SNAPSHOT_COLUMNS]
        return F.struct(*cols, eff.alias("effective_date"), exp.alias("expiration_date"),
                        current.alias("is_current"), F.lit(action).alias("merge_action"))

    new_version = version("s", today, date_lit(OPEN_END_DATE), F.lit(True), "inserted")
    replaced = version("s", today, date_lit(OPEN_END_DATE), F.lit(True), "replaced")
    kept = version("c", F.col("c.effective_date"), F.col("c.expiration_date"), F.lit(True), "kept")
    expired = version("c", F.col("c.effective_date"), today, F.lit(False), "expired")
    rows = (F.when(~has_c, F.array(new_version))
            .when(~has_s | ~changed, F.array(kept))
            .when(same_day, F.array(replaced))
            .otherwise(F.array(expired, new_version)))
    merged = j.select(F.inline(rows)).select(
        customer_version_key().alias("customer_key"),
        *[c for c in CUSTOMER_DIM_COLUMNS if c != "customer_key"], "merge_action")
    return MergeResult(merged.unionByName(hist))


def account_dimension(raw_txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per account id found in the master or in transactions.

    Listed accounts take every attribute from the master; unlisted ones take
    owner and opening date from their earliest transaction (ties to the
    smallest customer id), other attributes null. The earliest transaction is
    a partial ``min`` per account, so a busy account costs one row per input
    partition before the shuffle.
    """
    first = raw_txns.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.min(F.struct("transaction_date", "customer_id")).alias("_f"))
    m = accounts.alias("m")
    j = m.join(first.alias("f"), F.col("m.account_id") == F.col("f.account_id"), "full")
    listed = F.col("m.account_id").isNotNull()
    attrs = ["account_type", "account_status", "account_closed_date", "product_category",
             "product_subcategory", "is_primary_account", "credit_limit", "interest_rate"]
    acc = F.coalesce(F.col("m.account_id"), F.col("f.account_id"))
    return j.select(
        surrogate_key(acc, "ACC_", 10).alias("account_key"),
        acc.alias("account_id"),
        F.when(listed, F.col("m.customer_id")).otherwise(F.col("f._f.customer_id")).alias("customer_id"),
        *[F.col(f"m.{a}").alias(a) for a in attrs[:2]],
        F.when(listed, F.col("m.account_opened_date"))
        .otherwise(F.to_date(F.col("f._f.transaction_date"))).alias("account_opened_date"),
        *[F.col(f"m.{a}").alias(a) for a in attrs[2:]],
    )


CUSTOMER_DIM_SCHEMA = T.StructType([
    T.StructField("customer_key", T.LongType()), T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()), T.StructField("last_name", T.StringType()),
    T.StructField("full_name", T.StringType()), T.StructField("email_masked", T.StringType()),
    T.StructField("phone_masked", T.StringType()), T.StructField("date_of_birth", T.DateType()),
    T.StructField("age_group", T.StringType()), T.StructField("customer_age", T.IntegerType()),
    T.StructField("address", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("province", T.StringType()), T.StructField("postal_code", T.StringType()),
    T.StructField("region", T.StringType()), T.StructField("customer_since", T.DateType()),
    T.StructField("customer_tenure_years", T.IntegerType()),
    T.StructField("tenure_category", T.StringType()), T.StructField("customer_segment", T.StringType()),
    T.StructField("account_status", T.StringType()), T.StructField("credit_score", T.IntegerType()),
    T.StructField("risk_category", T.StringType()), T.StructField("risk_tier", T.IntegerType()),
    T.StructField("effective_date", T.DateType()), T.StructField("expiration_date", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
])
