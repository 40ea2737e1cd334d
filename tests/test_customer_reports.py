"""Segments, the dimension at a day, activity of restricted customers, and look-ups."""

import datetime as dt

import numpy as np
import pytest

from bankspark.operators import segments as seg
from bankspark.operators.reports import customer_access_audit, restricted_customer_activity
from bankspark.plans import customers as cu
from bankspark.plans import transactions as tx


def test_segments_keep_their_laws(spark, tiny):
    rows = tx.customer_segmentation(spark, tiny).toPandas()
    features = seg.behaviour_features(tx.transaction_behavior(spark, tiny)).toPandas()
    both = rows.merge(features, on="customer_id")
    assert len(both) == len(rows) == len(features)
    x = np.stack(both["features"])
    assert np.allclose(x.mean(0), 0) and np.allclose(x.std(0), 1)
    centres = np.stack([x[both["segment"] == s].mean(0) for s in (1, 2, 3, 4)])
    assert (np.diff(centres[:, 0]) > 0).all()
    far = np.linalg.norm(x[:, None] - centres, axis=2)
    own = far[np.arange(len(x)), both["segment"] - 1]
    assert np.allclose(own, both["distance_to_centre"])
    assert (own <= far.min(1) + 1e-9).mean() >= 0.99


@pytest.mark.parametrize("sizes, segments", [([], 0), ([3], 1), ([3, 3, 3], 1), ([1, 50], 2), ([1, 9, 80, 700, 700], 4)])
def test_segments_of_few_customers(spark, sizes, segments):
    schema = "customer_id string, " + ", ".join(f"{c} long" for c in seg.FEATURES)
    df = spark.createDataFrame([(f"c{i}", n, n, n, n) for i, n in enumerate(sizes)], schema)
    if sizes:
        df = seg.behaviour_features(df)
    else:
        df = df.selectExpr("customer_id", "cast(array() as array<double>) as features")
    got = seg.customer_segments(df).collect()
    assert len(got) == len(sizes)
    assert {r["segment"] for r in got} == set(range(1, segments + 1))


def _as_it_stood(rows, day):
    """The versions of a finished replay, put back to the end of ``day``."""
    out = set()
    for r in rows:
        if r["effective_date"] <= day:
            r = r.asDict()
            if r["expiration_date"] > day:
                r |= {"expiration_date": dt.date(2099, 12, 31), "is_current": True}
            out.add(tuple(r.values()))
    return out


def test_dimension_as_of_a_day(spark, tiny, tmp_path):
    whole = cu.customer_dimension_replay(spark, tiny, str(tmp_path / "whole")).collect()
    day = dt.date(2024, 12, 31)
    want = _as_it_stood(whole, day)
    assert want and len(want) < len(whole)
    folder = str(tmp_path / "stopped")
    early = {tuple(r) for r in cu.customer_dimension_as_of(spark, tiny, dt.date(2024, 8, 1), folder).collect()}
    assert early == _as_it_stood(whole, dt.date(2024, 8, 1))
    assert {tuple(r) for r in cu.customer_dimension_as_of(spark, tiny, day, folder).collect()} == want
    # A replay that has gone further still gives the earlier day.
    assert {tuple(r) for r in cu.customer_dimension_as_of(spark, tiny, day, str(tmp_path / "whole")).collect()} == want
    assert cu.customer_dimension_as_of(spark, tiny, dt.date(2000, 1, 1), folder).count() == 0


def test_restricted_activity_goes_by_the_version_of_the_day(spark):
    d, t = dt.date, dt.datetime
    dimension = spark.createDataFrame([
        ("a", d(2025, 1, 1), d(2025, 2, 1), "Active"), ("a", d(2025, 2, 1), d(2025, 3, 1), "Suspended"),
        ("a", d(2025, 3, 1), d(2099, 12, 31), "Active"), ("b", d(2025, 1, 1), d(2099, 12, 31), "closed"),
        ("c", d(2025, 1, 1), d(2099, 12, 31), "Closed")],
        "customer_id string, effective_date date, expiration_date date, account_status string")
    txns = spark.createDataFrame([
        ("a", t(2025, 1, 31, 23, 59), 1), ("a", t(2025, 2, 1), 5), ("a", t(2025, 2, 28, 23, 59), -7),
        ("a", t(2025, 2, 3), None), ("a", t(2025, 3, 1), 9), ("b", t(2025, 2, 1), 9), ("c", t(2024, 12, 31), 9)],
        "customer_id string, transaction_date timestamp_ntz, amount int")
    txns = txns.withColumn("amount", txns.amount.cast("decimal(15,2)"))
    assert [tuple(r) for r in restricted_customer_activity(txns, dimension).collect()] == [
        ("a", d(2025, 2, 1), d(2025, 3, 1), "Suspended", 3, 5, 7, t(2025, 2, 1), t(2025, 2, 28, 23, 59))]


def test_audit_counts_a_query_once_per_customer(spark):
    at = dt.datetime(2025, 1, 1)
    texts = ["x = 'CUST_000000001' or y = 'CUST_000000001'", "CUST_000000001,CUST_000000002", "xCUST_000000001",
             "CUST_0000000012", "CUST_000000001_old", "cust_000000001", "\u00e9CUST_000000002", ""]
    log = spark.createDataFrame([(q, "ann", at) for q in texts], "query_text string, user_name string, start_time timestamp_ntz")
    got = {(r["customer_id"], r["query_count"]) for r in customer_access_audit(log).collect()}
    assert got == {("CUST_000000001", 2), ("CUST_000000002", 2)}
