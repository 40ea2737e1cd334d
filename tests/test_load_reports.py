"""Loads report what they did, and a second load of the same rows adds none."""

from bankspark.plans import customers as cu
from bankspark.plans import transactions as tx


def test_loads_store_their_counts(spark, tiny, tmp_path):
    folder = str(tmp_path)
    merged = cu.customer_dimension_merge(spark, tiny, folder=f"{folder}/merge").count()
    loaded = tx.load_transaction_facts(spark, tiny, "2025-12-30", "2025-12-31", folder=f"{folder}/facts").count()
    assert tx.load_transaction_facts(spark, tiny, "2025-12-30", "2025-12-31", folder=f"{folder}/facts").count() == 0
    archived = tx.archive_transactions(spark, tiny, "2025-12-30", "2025-12-31", folder=f"{folder}/archive").count()
    found = sorted((r["measure"], r["row_count"]) for x in ("merge", "facts", "archive")
                   for r in spark.read.parquet(f"{folder}/{x}/load_report").collect())
    assert found == sorted([("versions_expired", 0), ("versions_inserted", merged), ("facts_appended", loaded),
                            ("facts_appended", 0), ("rows_archived", archived)])
    assert loaded == archived > 0
