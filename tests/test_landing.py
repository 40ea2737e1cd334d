"""Landing delivered files: declared schemas, quarantine and stamping."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankspark.sources import landing, schemas

LOAD = dt.datetime(2025, 12, 31, 23, 0, 0)


def _write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_transaction_feed_quarantines_malformed_rows(spark, tmp_path):
    # Made-up delivery with deliberately malformed rows, for the test.
    csv = _write(tmp_path / "txns.csv", "\n".join([
        "transaction_id,customer_id,account_id,transaction_date,transaction_type,amount,merchant_category,"
        "description,channel,loaded_at",
        "TXN_1,CUST_1,ACC_1,2025-12-01 10:00:00,Debit,-12.50, Grocery ,\"memo, with comma\",ATM,",
        "TXN_2,CUST_1,ACC_1,2025-12-01 11:00:00,Debit,12.345,Gas,x,ATM,",
        "TXN_3,CUST_2,ACC_2,not a time,Credit,5.00,Gas,x,Online,",
        "TXN_4,CUST_2,ACC_2,2025-12-02 09:00:00,Credit,12345678901234.00,Gas,x,Online,",
        "TXN_1,CUST_1,ACC_1,2025-12-01 10:00:00,Debit,-12.50, Grocery ,\"memo, with comma\",ATM,2025-12-01 10:05:00",
        "TXN_5,CUST_3,,2025-12-03 09:00:00,,,,,,",
    ]) + "\n")
    rows, report = landing.land_feed(spark, csv, "csv", schemas.BANK_TRANSACTIONS, LOAD,
                                     str(tmp_path / "raw"), str(tmp_path / "quarantine"))
    assert (report.rows_loaded, report.rows_quarantined) == (3, 3)
    got = rows.orderBy("transaction_id", "loaded_at").collect()
    assert [r["transaction_id"] for r in got] == ["TXN_1", "TXN_1", "TXN_5"]
    assert got[0]["merchant_category"] == " Grocery " and got[0]["amount"] == Decimal("-12.50")
    assert {r["loaded_at"] for r in got} == {LOAD, dt.datetime(2025, 12, 1, 10, 5)}
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted(r["reason"].split(":")[0] for r in quarantined) == ["amount", "amount", "transaction_date"]
    assert spark.read.parquet(str(tmp_path / "raw")).count() == 3


def test_customer_csv_by_position_and_land_raw(spark, tmp_path):
    # Made-up customer rows for the test.
    csv = _write(tmp_path / "cust.csv", "\n".join([
        "id,fn,ln,mail,ph,dob,addr,city,prov,pc,sin,since,status",
        "CUST_1,  Ana ,Lee, A@X.ca ,403-555-0001,1980-01-02,1 Main St,Calgary,ab,T2P1A1,046-837-742,2015-06-01,active",
        "CUST_2,Ben,Kim,bad,4035550002,not-a-date,2 Main St,Banff,AB,T1L 1A1,046837742,2030-01-01,Active",
    ]) + "\n")
    df = landing.read_customers_csv(spark, csv)
    assert df.columns == landing.CUSTOMER_FILE_FIELDS
    rows = {r["customer_id"]: r for r in df.collect()}
    assert rows["CUST_1"]["date_of_birth"] == dt.date(1980, 1, 2) and rows["CUST_1"]["first_name"] == "  Ana "
    assert rows["CUST_2"]["date_of_birth"] is None
    n = landing.land_raw(df, str(tmp_path / "raw"), LOAD)
    assert n == 2
    assert spark.read.parquet(str(tmp_path / "raw")).filter(F.col("loaded_at") == F.lit(LOAD)).count() == 2


def test_bulk_transaction_csv_fails_fast(spark, tmp_path):
    # Made-up malformed delivery for the test.
    csv = _write(tmp_path / "bad.csv", "transaction_id,customer_id,account_id,transaction_date,transaction_type,"
                 "amount,merchant_category,description,channel\nTXN_1,C,A,yesterday,Debit,1.00,Gas,x,ATM\n")
    with pytest.raises(Exception):
        landing.read_transactions_csv(spark, csv).collect()


def test_rows_with_the_wrong_number_of_fields_and_long_amounts_are_quarantined(spark, tmp_path):
    # Made-up delivery with deliberately broken rows.
    head = ",".join(f.name for f in schemas.BANK_TRANSACTIONS.fields)
    row = "TXN_{},C,A,2025-12-01 10:00:00,Debit,{},Gas,x,ATM,2025-12-01 10:05:00"
    csv = _write(tmp_path / "t.csv", "\n".join([
        head, row.format(1, "1.00"), row.format(2, "1.00000000000001"), row.format(3, "1.00") + ",extra",
        "TXN_4,C,A", row.format(5, "2.5000")]) + "\n")
    rows, report = landing.land_feed(spark, csv, "csv", schemas.BANK_TRANSACTIONS, LOAD,
                                     str(tmp_path / "raw"), str(tmp_path / "quarantine"))
    assert sorted(r["transaction_id"] for r in rows.collect()) == ["TXN_1", "TXN_5"]
    assert (report.rows_loaded, report.rows_quarantined) == (2, 3)
    reasons = [r["reason"].split(":")[0] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()]
    assert sorted(reasons) == ["amount", "record", "record"]


def test_json_is_read_with_the_declared_fields(spark, tmp_path):
    # Made-up delivery with a deliberately broken line.
    lines = ['{"transaction_id": "0012", "amount": 3.5, "transaction_date": "2025-12-01 10:00:00", "unknown": 1}',
             '{"transaction_id": "2", "amount": "much"}', "{broken"]
    path = _write(tmp_path / "t.json", "\n".join(lines) + "\n")
    rows, report = landing.land_feed(spark, path, "json", schemas.BANK_TRANSACTIONS, LOAD,
                                     str(tmp_path / "raw"), str(tmp_path / "quarantine"))
    assert [(r["transaction_id"], r["amount"]) for r in rows.collect()] == [("0012", Decimal("3.50"))]
    assert report.rows_quarantined == 2
