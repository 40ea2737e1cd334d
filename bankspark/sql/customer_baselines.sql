-- 90-day spending baselines up to 2025-12-31 23:59:59 of customers with at least five transactions.
WITH t AS (
    SELECT * FROM bank_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, account_id DESC NULLS LAST,
                 transaction_date DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST,
                 merchant_category DESC NULLS LAST, description DESC NULLS LAST, channel DESC NULLS LAST) = 1
), w AS (
    SELECT *, hour(transaction_date) AS h FROM t
    WHERE transaction_date >= TIMESTAMP '2025-10-02 00:00:00'
      AND transaction_date <= TIMESTAMP '2025-12-31 23:59:59'
), modal AS (
    SELECT customer_id, h AS typical_hour FROM (SELECT customer_id, h, count(*) AS n FROM w GROUP BY 1, 2)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, h ASC) = 1
)
SELECT w.customer_id, avg(amount::DOUBLE) AS avg_amount, stddev_samp(amount::DOUBLE) AS stddev_amount,
       quantile_cont(amount::DOUBLE, 0.95) AS pct_95_amount, count(*)::BIGINT AS baseline_transaction_count,
       avg(amount::DOUBLE) FILTER (WHERE amount > 0) AS avg_credit_amount,
       avg(-amount::DOUBLE) FILTER (WHERE amount < 0) AS avg_debit_amount,
       any_value(m.typical_hour)::INTEGER AS typical_hour,
       count(DISTINCT merchant_category)::BIGINT AS typical_merchant_diversity,
       count(DISTINCT channel)::BIGINT AS typical_channel_diversity
FROM w JOIN modal m USING (customer_id)
GROUP BY w.customer_id
HAVING count(*) >= 5
