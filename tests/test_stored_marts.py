"""Reports read the marts of earlier loads."""

from bankspark.plans import operations as op
from bankspark.plans import transactions as tx


def test_reports_read_stored_facts(spark, tiny, tmp_path):
    marts = str(tmp_path / "marts")
    first = op.check_fact_amounts(spark, tiny, marts_dir=marts).collect()
    table = spark.read.option("basePath", f"{marts}/fact_transactions").parquet(f"{marts}/fact_transactions/load=*").drop("load")
    # Only a reader of the stored table can see the rows of a second, made-up load.
    table.limit(3).selectExpr("* except (transaction_amount)", "cast(null as decimal(15,2)) as transaction_amount") \
        .write.partitionBy("transaction_month").parquet(f"{marts}/fact_transactions/load=bad")
    assert op.check_fact_amounts(spark, tiny, marts_dir=marts).first()[0] == first[0][0] + 3


def test_a_stored_range_equals_a_fresh_one(spark, tiny, tmp_path):
    marts = str(tmp_path / "marts")
    fresh = tx.customer_daily_summary(spark, tiny, "2025-12-01", "2025-12-31")
    op.check_fact_amounts(spark, tiny, marts_dir=marts)
    stored = tx.customer_daily_summary(spark, tiny, "2025-12-01", "2025-12-31", marts_dir=marts)
    assert fresh.count() == stored.count() > 0
    assert fresh.select("customer_id", "summary_date", "transaction_count").exceptAll(
        stored.select("customer_id", "summary_date", "transaction_count")).count() == 0


def test_a_day_opens_the_files_of_its_month_alone(spark, tiny, tmp_path):
    marts = str(tmp_path / "marts")
    op.check_fact_amounts(spark, tiny, marts_dir=marts)
    day = tx.read_fact_table(spark, f"{marts}/fact_transactions", "2025-12-30", "2025-12-30")
    assert day.count() > 0
    scans = [line for line in day._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scans and all("PartitionFilters: [isnotnull(transaction_month" in line for line in scans)
