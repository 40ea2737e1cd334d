-- The one-row report of a full backfill.
{marts}
)
SELECT (SELECT count(*) FROM dim WHERE is_current)::BIGINT AS current_customers,
       (SELECT count(*) FROM facts)::BIGINT AS facts_loaded,
       (SELECT CAST(min(transaction_date) AS DATE) FROM bank_transactions) AS first_date,
       (SELECT CAST(max(transaction_date) AS DATE) FROM bank_transactions) AS last_date
