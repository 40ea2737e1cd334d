"""Calendar, lookups, the type-2 merge and the set-based replay."""

import datetime as dt

from pyspark.sql import functions as F

from bankspark.operators import dimensions as dims
from bankspark.operators import replay as rp
from bankspark.operators import staging
from bankspark.plans.customers import replay_customer_dimension
from bankspark.sources.tables import RawTables

AS_OF = dt.datetime(2025, 12, 31, 23, 59, 59)


def test_calendar_rules(spark):
    cal = dims.calendar_dimension(spark)
    assert cal.count() == 4018
    rows = {r["date_actual"]: r for r in cal.filter(F.col("date_actual").isin(
        dt.date(2024, 12, 30), dt.date(2025, 1, 1), dt.date(2025, 3, 31), dt.date(2025, 4, 1),
        dt.date(2025, 7, 1), dt.date(2025, 12, 26), dt.date(2025, 12, 27))).collect()}
    d = rows[dt.date(2024, 12, 30)]
    assert (d["week_of_year"], d["week_start_date"], d["day_of_week"], d["day_of_week_name"]) == (
        1, dt.date(2024, 12, 30), 1, "Mon")
    ny = rows[dt.date(2025, 1, 1)]
    assert ny["is_holiday"] and not ny["is_business_day"] and ny["holiday_name"] == "New Year's Day"
    assert (ny["fiscal_year"], ny["fiscal_month"], ny["fiscal_quarter"]) == (2025, 10, 4)
    apr = rows[dt.date(2025, 4, 1)]
    assert (apr["fiscal_year"], apr["fiscal_month"], apr["fiscal_quarter"]) == (2026, 1, 1)
    assert rows[dt.date(2025, 3, 31)]["last_day_of_quarter"] == dt.date(2025, 3, 31)
    assert rows[dt.date(2025, 12, 27)]["is_weekend"] and rows[dt.date(2025, 12, 27)]["holiday_name"] is None
    assert (apr["quarter_year"], apr["month_year"], apr["month_name"]) == ("2025-Q2", "2025-04", "Apr")


def test_time_of_day_and_lookups(spark):
    tod = {r["time_key"]: r for r in dims.time_of_day_dimension(spark).collect()}
    assert len(tod) == 96
    assert (tod[0]["hour_12"], tod[0]["am_pm"], tod[0]["time_period"]) == (12, "AM", "Night")
    assert (tod[51]["hour_24"], tod[51]["minute"], tod[51]["hour_12"]) == (12, 45, 12)
    assert tod[36]["business_hours"] == "Business Hours" and tod[72]["business_hours"] == "After Hours"
    merch = dims.merchant_dimension(spark).orderBy("merchant_key").collect()
    assert [m["merchant_category"] for m in merch if m["is_high_risk"]] == ["Cash Advance", "Gaming", "Crypto"]
    chan = dims.channel_dimension(spark).orderBy("channel_key").collect()
    assert [c["channel_name"] for c in chan] == ["ATM", "Online", "Mobile", "Branch", "Phone", "Call Center"]


def _snapshot_row(spark, cid, last, city, score):
    # Made-up customer for the test.
    row = dict(customer_id=cid, first_name="ANA", last_name=last, full_name=f"ANA {last}",
               email_masked="an****@x.ca", phone_masked="XXX-XXX-XXXX", date_of_birth=dt.date(1980, 1, 1),
               age_group="45-54", customer_age=45, address="1 Main St", city=city, province="AB",
               postal_code="T2P 1A1", region="Western", customer_since=dt.date(2015, 1, 1),
               customer_tenure_years=10, tenure_category="Long-term (10+ years)",
               customer_segment="Established Banking", account_status="Active", credit_score=score,
               risk_category=None, risk_tier=2)
    schema = dims.CUSTOMER_DIM_SCHEMA
    fields = [f for f in schema.fields if f.name in dims.SNAPSHOT_COLUMNS]
    from pyspark.sql import types as T

    return spark.createDataFrame([tuple(row[f.name] for f in fields)], T.StructType(fields))


def test_scd2_merge_versions(spark):
    empty = dims.empty_customer_dimension(spark)
    d1 = dt.datetime(2025, 1, 10, 23, 59, 59)
    first = dims.scd2_merge(empty, _snapshot_row(spark, "C1", "LEE", "Calgary", 700), d1).dimension
    assert first.count() == 1
    # merging the same snapshot again changes nothing
    again = dims.scd2_merge(first, _snapshot_row(spark, "C1", "LEE", "Calgary", 700), d1).dimension
    assert sorted(again.collect()) == sorted(first.collect())
    # an untracked change (city) is ignored
    d2 = dt.datetime(2025, 2, 1, 23, 59, 59)
    untracked = dims.scd2_merge(first, _snapshot_row(spark, "C1", "LEE", "Banff", 700), d2)
    assert untracked.dimension.collect()[0]["city"] == "Calgary"
    # a tracked change expires the old version and opens a new one
    tracked = dims.scd2_merge(first, _snapshot_row(spark, "C1", "KIM", "Calgary", 700), d2)
    rows = sorted(tracked.dimension.collect(), key=lambda r: r["effective_date"])
    assert [(r["effective_date"], r["expiration_date"], r["is_current"]) for r in rows] == [
        (dt.date(2025, 1, 10), dt.date(2025, 2, 1), False), (dt.date(2025, 2, 1), dt.date(2099, 12, 31), True)]
    assert tracked.counts().collect()[0].asDict() == {"versions_expired": 1, "versions_inserted": 1}
    # a second change the same day replaces the new version in place
    same_day = dims.scd2_merge(tracked.dimension, _snapshot_row(spark, "C1", "PARK", "Calgary", 700), d2)
    rows = sorted(same_day.dimension.collect(), key=lambda r: r["effective_date"])
    assert len(rows) == 2 and rows[1]["last_name"] == "PARK" and rows[1]["is_current"]
    # null equals '' in a tracked column
    nulls = dims.scd2_merge(first, _snapshot_row(spark, "C1", "LEE", "Calgary", 700)
                            .withColumn("risk_category", F.lit("")), d2)
    assert nulls.dimension.count() == 1
    # an absent customer keeps its current version
    other = dims.scd2_merge(first, _snapshot_row(spark, "C2", "WU", "Calgary", 640), d2).dimension
    assert other.filter(F.col("is_current")).count() == 2


def test_replay_equals_daily_loop(spark, tiny, tmp_path):
    raw = RawTables(spark, tiny)
    changes = raw.customer_changes
    staged = staging.stage_customers(raw.customer_profiles, AS_OF)
    staged = spark.createDataFrame(staged.collect(), staged.schema)
    dim = dims.empty_customer_dimension(spark)
    for day in rp.replay_days(changes):
        as_of = dt.datetime(day.year, day.month, day.day, 23, 59, 59)
        staged = staging.upsert_staged_customers(
            staged, changes.filter(F.to_date("loaded_at") == F.lit(day)), as_of)
        staged = spark.createDataFrame(staged.collect(), staged.schema)
        snap = dims.customer_attributes(staged, raw.credit_scores, as_of)
        dim = dims.scd2_merge(dim, snap, as_of).dimension
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    fast = replay_customer_dimension(spark, tiny, str(tmp_path / "replay"), days_per_checkpoint=5)
    a, b = dim.select(*dims.CUSTOMER_DIM_COLUMNS), fast.select(*dims.CUSTOMER_DIM_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # one current version per customer, and a rerun resumes with nothing left to do
    assert fast.groupBy("customer_id").agg(F.count_if("is_current").alias("n")).filter("n != 1").count() == 0
    rerun = replay_customer_dimension(spark, tiny, str(tmp_path / "replay"), days_per_checkpoint=5)
    assert rerun.exceptAll(fast).count() == 0 and fast.exceptAll(rerun).count() == 0


def test_account_dimension_first_transaction(spark):
    # Made-up accounts and transactions for the test.
    txns = spark.createDataFrame([
        ("ACC_1", "C9", dt.datetime(2025, 3, 1, 10)), ("ACC_1", "C2", dt.datetime(2025, 3, 1, 10)),
        ("ACC_2", "C3", dt.datetime(2025, 1, 1)), (None, "C4", dt.datetime(2025, 1, 1)),
    ], "account_id string, customer_id string, transaction_date timestamp_ntz")
    accounts = spark.createDataFrame([("ACC_2", "C7", "Savings", "Open", dt.date(2020, 5, 5))],
                                     "account_id string, customer_id string, account_type string, "
                                     "account_status string, account_opened_date date") \
        .select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("account_closed_date", "date"), ("product_category", "string"), ("product_subcategory", "string"),
            ("is_primary_account", "boolean"), ("credit_limit", "decimal(15,2)"), ("interest_rate", "decimal(5,4)")]])
    rows = {r["account_id"]: r for r in dims.account_dimension(txns, accounts).collect()}
    assert set(rows) == {"ACC_1", "ACC_2"}
    assert (rows["ACC_1"]["customer_id"], rows["ACC_1"]["account_opened_date"]) == ("C2", dt.date(2025, 3, 1))
    assert (rows["ACC_2"]["customer_id"], rows["ACC_2"]["account_type"]) == ("C7", "Savings")
    assert rows["ACC_1"]["account_key"] != rows["ACC_2"]["account_key"]
