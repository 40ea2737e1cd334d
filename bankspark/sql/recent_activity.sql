-- Each customer's last 24 hours up to 2025-12-31 23:59:59, one row per transaction id.
WITH t AS (
    SELECT * FROM bank_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, account_id DESC NULLS LAST,
                 transaction_date DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST,
                 merchant_category DESC NULLS LAST, description DESC NULLS LAST, channel DESC NULLS LAST) = 1
)
SELECT customer_id, count(*)::BIGINT AS transaction_count_24h,
       count(*) FILTER (WHERE abs(amount) > 5000)::BIGINT AS large_transactions,
       max(transaction_date) AS last_transaction_date,
       count(DISTINCT merchant_category)::BIGINT AS merchant_diversity,
       stddev_samp(amount::DOUBLE) AS amount_volatility
FROM t
WHERE transaction_date BETWEEN TIMESTAMP '2025-12-30 23:59:59' AND TIMESTAMP '2025-12-31 23:59:59'
GROUP BY customer_id
