"""Boundaries of the business rules and the masks."""

import datetime as dt

from pyspark.sql import functions as F

from bankspark.functions import masking, rules
from bankspark.functions.columns import (
    HASHED_KEYS_FROM, add_months, customer_version_key, flag_list, surrogate_key,
)


def _values(spark, values, fn, dtype="int"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_bureau_band_edges(spark):
    got = _values(spark, [900, 901, 800, 799, 750, 749, 650, 649, 600, 599, 550, 549, 300, 299, None],
                  rules.bureau_risk_band)
    assert got == ["VERY_LOW", "UNKNOWN", "VERY_LOW", "LOW", "LOW", "MEDIUM", "MEDIUM", "MEDIUM_HIGH",
                   "MEDIUM_HIGH", "HIGH", "HIGH", "VERY_HIGH", "VERY_HIGH", "UNKNOWN", "UNKNOWN"]


def test_credit_tier_null_is_worst(spark):
    assert _values(spark, [800, 799, 550, 549, None], rules.credit_risk_tier) == [1, 2, 6, 7, 7]


def test_activity_and_behavior_tiers(spark):
    assert _values(spark, [20, 19, 10, 9, 5, 4, 1, 0, None], rules.activity_risk_tier) == [1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert _values(spark, [100.0, 100.01, 2000.0, 2000.5, None], rules.behavior_risk_tier, "double") == [1, 2, 4, 5, 5]


def test_region_exact_codes(spark):
    got = _values(spark, ["ON", "qc", "BC", "NL", "YT", None, "Ontario"], rules.region, "string")
    assert got == ["Central", "Northern", "Western", "Atlantic", "Northern", "Northern", "Northern"]


def test_segment_and_age_group(spark):
    assert _values(spark, [65, 64, 45, 30, 29, None], rules.customer_segment) == [
        "Senior Banking", "Established Banking", "Established Banking", "Prime Banking",
        "Young Professional", "Young Professional"]
    assert _values(spark, [24, 25, 64, 65, None], rules.age_group) == ["18-24", "25-34", "55-64", "65+", "65+"]


def test_email_mask(spark):
    # Made-up addresses for the test.
    emails = [" Ab.c@x.ca", "a@x.ca", "bad", None, "ab@x@y.ca", "ab\n@x.ca", "ab@"]
    got = _values(spark, emails, lambda c: masking.mask_email(c, "ANALYST"), "string")
    assert got == [" A****@x.ca", "****", "****", None, "ab****@y.ca", "****", "ab****@"]
    clear = _values(spark, emails, lambda c: masking.mask_email(c, "COMPLIANCE_OFFICER"), "string")
    assert clear == emails


def test_sin_and_phone_masks(spark):
    # Made-up identifiers for the test.
    sins = ["046-837-742", "12", None]
    assert _values(spark, sins, lambda c: masking.mask_sin(c, "RISK_MANAGER"), "string") == [
        "XXX-XXX-742", "XXX-XXX-12", None]
    phones = ["(335) 555 2864", None]
    assert _values(spark, phones, lambda c: masking.mask_phone(c, "RISK_MANAGER"), "string") == [
        "XXX-XXX-2864", None]
    assert _values(spark, phones, lambda c: masking.mask_phone(c, "ANALYST"), "string") == [
        "XXX-XXX-XXXX", "XXX-XXX-XXXX"]
    assert _values(spark, phones, lambda c: masking.mask_phone(c, "SYSADMIN"), "string") == phones
    # Roles match by exact name only.
    assert _values(spark, phones, lambda c: masking.mask_phone(c, "sysadmin"), "string") == [
        "XXX-XXX-XXXX", "XXX-XXX-XXXX"]


def test_flag_list_has_no_gaps(spark):
    df = spark.createDataFrame([(1, None), (0, 1)], "a int, b int")
    got = df.select(flag_list([(F.col("a") == 1, "A"), (F.col("b") == 1, "B")])).collect()
    assert [r[0] for r in got] == [["A"], ["B"]]


def test_keys_of_usual_ids_are_their_digits(spark):
    ids = ["TXN_000000000000", "TXN_000000000012", "TXN_999999999999", "TXN_12", "txn_000000000012",
           "TXN_000000000012\n", "TXN_0000000000123", "12", "", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    keys = [r[0] for r in df.select(surrogate_key("id", "TXN_", 12)).collect()]
    assert keys[:3] == [0, 12, 999_999_999_999]
    assert len(set(keys)) == len(ids) and min(keys[3:]) >= HASHED_KEYS_FROM


def test_keys_of_versions_differ_by_customer_and_day(spark):
    days = [dt.date(1970, 1, 1), dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2099, 12, 31)]
    rows = [(c, d) for c in ("CUST_000000001", "CUST_000000002", "CUST_999999999", "other") for d in days]
    df = spark.createDataFrame(rows, "customer_id string, effective_date date")
    keys = [r[0] for r in df.select(customer_version_key()).collect()]
    assert len(set(keys)) == len(rows) and min(keys) >= 0


def test_add_months_clamps():
    assert add_months(dt.date(2025, 12, 31), -12) == dt.date(2024, 12, 31)
    assert add_months(dt.date(2025, 3, 31), -1) == dt.date(2025, 2, 28)
    assert add_months(dt.date(2024, 3, 31), -1) == dt.date(2024, 2, 29)
