-- Each customer's twelve months up to 2025-12-31 23:59:59, one row per transaction id.
WITH t AS (
    SELECT * FROM bank_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, account_id DESC NULLS LAST,
                 transaction_date DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST,
                 merchant_category DESC NULLS LAST, description DESC NULLS LAST, channel DESC NULLS LAST) = 1
), w AS (
    SELECT * FROM t
    WHERE transaction_date >= TIMESTAMP '2024-12-31 00:00:00'
      AND transaction_date <= TIMESTAMP '2025-12-31 23:59:59'
)
SELECT customer_id, count(*)::BIGINT AS total_transactions,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0)::DECIMAL(25, 2) AS total_credits,
       coalesce(sum(-amount) FILTER (WHERE amount < 0), 0)::DECIMAL(25, 2) AS total_debits,
       avg(amount::DOUBLE) AS avg_transaction_amount,
       stddev_samp(amount::DOUBLE) AS transaction_volatility,
       count(*) FILTER (WHERE channel = 'ATM')::BIGINT AS atm_usage,
       count(*) FILTER (WHERE channel = 'Online')::BIGINT AS online_usage,
       count(*) FILTER (WHERE channel = 'Mobile')::BIGINT AS mobile_usage,
       count(*) FILTER (WHERE channel = 'Branch')::BIGINT AS branch_usage,
       count(*) FILTER (WHERE hour(transaction_date) >= 22 OR hour(transaction_date) <= 5)::BIGINT
           AS after_hours_transactions,
       count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-12-01 00:00:00')::BIGINT AS recent_transactions,
       coalesce(sum(amount) FILTER (WHERE transaction_date >= TIMESTAMP '2025-12-01 00:00:00' AND amount > 0), 0)
           ::DECIMAL(25, 2) AS recent_credits,
       count(*) FILTER (WHERE abs(amount) > 10000)::BIGINT AS large_transactions,
       max(abs(amount))::DECIMAL(15, 2) AS largest_transaction
FROM w GROUP BY customer_id
