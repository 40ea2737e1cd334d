"""Staging, upserts, quality report and the fraud scoring rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bankspark.operators import fraud, staging
from bankspark.sources import schemas

AS_OF = dt.datetime(2025, 12, 31, 23, 59, 59)
T = dt.datetime(2025, 12, 1, 12, 0, 0)


def _profile(cid, email=" A@X.ca ", dob=dt.date(1980, 1, 1), since=dt.date(2010, 1, 1),
             status="Active", loaded=T, first="  ana ", last="lee"):
    # Made-up customer for the test.
    return (cid, first, last, email, "403-555-0001", dob, "1 Main St", "Calgary", "AB", "T2P1A1",
            "046837742", since, status, loaded)


def test_stage_customers_flags_and_latest(spark):
    rows = [
        _profile("C1", email=None),
        _profile("C2", email="bad@x", dob=dt.date(2030, 1, 1)),
        _profile("C3", dob=dt.date(2030, 1, 1), since=dt.date(2030, 1, 1)),
        _profile("C4", since=dt.date(2030, 1, 1)),
        _profile("C5", loaded=T, last="old"), _profile("C5", loaded=T + dt.timedelta(days=1), last="new"),
        _profile("C5", loaded=T + dt.timedelta(days=1), last="new"),
    ]
    raw = spark.createDataFrame(rows, schemas.CUSTOMER_PROFILES)
    out = {r["customer_id"]: r for r in staging.stage_customers(raw, AS_OF).collect()}
    assert out["C1"]["data_quality_flag"] == "VALID"
    assert out["C2"]["data_quality_flag"] == "INVALID_EMAIL"
    assert out["C3"]["data_quality_flag"] == "INVALID_DOB"
    assert out["C4"]["data_quality_flag"] == "INVALID_START_DATE"
    assert out["C5"]["last_name"] == "NEW" and out["C5"]["first_name"] == "ANA"
    assert out["C4"]["email"] == "a@x.ca"
    report = {r["data_quality_flag"]: r for r in staging.customer_quality_report(
        staging.stage_customers(raw, AS_OF)).collect()}
    assert report["VALID"]["record_count"] == 2 and report["VALID"]["percentage"] == 40.0


def test_upsert_changes_only_names_and_email(spark):
    raw = spark.createDataFrame([_profile("C1", status="Suspended")], schemas.CUSTOMER_PROFILES)
    staged = staging.stage_customers(raw, AS_OF)
    ch = [
        _profile("C1", last="kim", status="Active", loaded=T) + ("INSERT", True),
        _profile("C1", last="park", status="Active", loaded=T + dt.timedelta(hours=1)) + ("INSERT", True),
        _profile("C1", last="gone", loaded=T + dt.timedelta(hours=2)) + ("DELETE", True),
        _profile("C9", since=dt.date(2030, 1, 1), loaded=T) + ("INSERT", False),
    ]
    changes = spark.createDataFrame(ch, schemas.CUSTOMER_CHANGES)
    out = {r["customer_id"]: r for r in staging.upsert_staged_customers(staged, changes, AS_OF).collect()}
    assert out["C1"]["last_name"] == "PARK" and out["C1"]["account_status"] == "Suspended"
    assert out["C9"]["data_quality_flag"] == "VALID"  # no start-date rule for inserts
    assert out["C9"]["processed_at"] == AS_OF


def _txn(i, cust, ts, amount, cat="Grocery", ch="Online"):
    return (f"T{i:04d}", cust, "ACC_1", ts, "Debit", None if amount is None else Decimal(amount), cat,
            "Shop", ch, ts + dt.timedelta(minutes=5))


def test_baselines_min_count_and_mode(spark):
    base = dt.datetime(2025, 12, 10, 9, 0)
    rows = [_txn(i, "FOUR", base + dt.timedelta(days=i), "10.00") for i in range(4)]
    rows += [_txn(10 + i, "FIVE", base + dt.timedelta(days=i, hours=(i % 2) * 5), "10.00") for i in range(5)]
    txns = fraud.fraud_window(spark.createDataFrame(rows, schemas.BANK_TRANSACTIONS), AS_OF)
    b = {r["customer_id"]: r for r in fraud.customer_baselines(txns, AS_OF).collect()}
    assert set(b) == {"FIVE"}
    five = b["FIVE"]
    assert five["stddev_amount"] == 0.0 and five["pct_95_amount"] == 10.0
    assert five["typical_hour"] == 9 and five["avg_debit_amount"] is None


def test_anomaly_scoring_signals(spark):
    base = dt.datetime(2025, 12, 27, 3, 0)  # a Saturday night
    rows = [_txn(i, "C", dt.datetime(2025, 11, 1 + i, 14, 0), "-20.00") for i in range(10)]
    rows += [_txn(100 + i, "C", base + dt.timedelta(minutes=10 * i), "-5000.00", cat=f"M{i}") for i in range(5)]
    txns = fraud.fraud_window(spark.createDataFrame(rows, schemas.BANK_TRANSACTIONS), AS_OF)
    out = {r["transaction_id"]: r for r in fraud.transaction_anomalies(txns, AS_OF).collect()}
    last = out["T0104"]
    assert last["transactions_last_hour"] == 5 and last["velocity_anomaly_score"] == 3
    assert last["time_anomaly_score"] == 3 and last["weekend_anomaly_flag"] == 1
    assert last["fraud_risk_level"] == "HIGH_RISK"
    assert last["alert_flags"][:2] == ["TIME_ANOMALY", "VELOCITY_ALERT"]
    alerts = fraud.fraud_alerts(fraud.transaction_anomalies(txns, AS_OF, ordered=False),
                                dt.datetime(2025, 12, 27, 3, 50))
    assert alerts.filter(F.col("transaction_id") == "T0104").count() == 1
    rec = alerts.filter(F.col("transaction_id") == "T0104").collect()[0]
    import hashlib

    assert rec["alert_id"] == hashlib.md5(b"T0104").hexdigest()


def test_scores_start_from_stored_transactions(spark, tiny):
    from bankspark.plans import transactions as tx

    for scores in (tx.velocity_features, tx.anomaly_signals, tx.fraud_dashboard):
        files = scores(spark, tiny).inputFiles()
        assert files and not any("bank_transactions" in name for name in files)
