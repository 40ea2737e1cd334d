-- Raw rows of 2025-12-31 against that day's facts.
{marts}
), raw_side AS (
    SELECT count(*)::BIGINT AS n, sum(amount)::DECIMAL(25, 2) AS total FROM bank_transactions
    WHERE CAST(transaction_date AS DATE) = DATE '2025-12-31'
), mart_side AS (
    SELECT count(*)::BIGINT AS n, sum(transaction_amount)::DECIMAL(25, 2) AS total FROM facts
    WHERE transaction_date = DATE '2025-12-31'
)
SELECT 'RAW_LAYER' AS source_layer, r.n AS transaction_count, r.total AS total_amount, r.n - m.n AS variance_count,
       (r.total - m.total)::DECIMAL(26, 2) AS variance_amount FROM raw_side r, mart_side m
UNION ALL
SELECT 'MARTS_LAYER', m.n, m.total, r.n - m.n, (r.total - m.total)::DECIMAL(26, 2) FROM raw_side r, mart_side m
