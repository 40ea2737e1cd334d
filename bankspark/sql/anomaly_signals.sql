-- Five anomaly signals of each recent transaction of a customer with a baseline, at 2025-12-31 23:59:59.
WITH baselines AS (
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
), velocity AS (
    WITH t AS (
        SELECT * FROM bank_transactions
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, account_id DESC NULLS LAST,
                     transaction_date DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST,
                     merchant_category DESC NULLS LAST, description DESC NULLS LAST, channel DESC NULLS LAST) = 1
    ), w AS (
        SELECT * FROM t
        WHERE transaction_date >= TIMESTAMP '2025-12-24 00:00:00'
          AND transaction_date <= TIMESTAMP '2025-12-31 23:59:59'
    )
    SELECT transaction_id, customer_id, transaction_date AS transaction_timestamp, amount, merchant_category,
           channel, description, abs(amount) AS transaction_amount,
           hour(transaction_date)::INTEGER AS transaction_hour, dayofweek(transaction_date)::INTEGER AS day_of_week,
           count(*) OVER (PARTITION BY customer_id ORDER BY transaction_date
                          RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)::BIGINT AS transactions_last_hour,
           count(*) OVER w24::BIGINT AS transactions_last_24h,
           (sum(abs(amount)) OVER w24)::DECIMAL(25, 2) AS amount_last_24h,
           count(DISTINCT merchant_category) OVER w24::BIGINT AS unique_merchants_24h
    FROM w
    WINDOW w24 AS (PARTITION BY customer_id ORDER BY transaction_date
                   RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
), scored AS (
    SELECT v.*,
           CASE WHEN b.stddev_amount > 0 THEN abs(v.amount::DOUBLE - b.avg_amount) / b.stddev_amount
                WHEN v.amount IS NOT NULL THEN 0.0 END AS z,
           CASE WHEN abs(v.amount::DOUBLE) > 2 * b.pct_95_amount THEN 1 ELSE 0 END AS large_transaction_flag,
           CASE WHEN v.transaction_hour BETWEEN 2 AND 5 THEN 3
                WHEN abs(v.transaction_hour - b.typical_hour) > 6 THEN 2 ELSE 0 END AS time_anomaly_score,
           CASE WHEN v.transactions_last_hour >= 5 THEN 3 WHEN v.transactions_last_hour >= 3 THEN 2
                WHEN v.transactions_last_24h >= 20 THEN 2 WHEN v.transactions_last_24h >= 15 THEN 1
                ELSE 0 END AS velocity_anomaly_score,
           CASE WHEN v.day_of_week IN (0, 6) AND abs(v.amount::DOUBLE) > 2 * b.avg_amount THEN 1 ELSE 0 END
               AS weekend_anomaly_flag
    FROM velocity v JOIN baselines b USING (customer_id)
)
SELECT transaction_id, customer_id, z AS amount_z_score, large_transaction_flag::INTEGER AS large_transaction_flag,
       time_anomaly_score::INTEGER AS time_anomaly_score, velocity_anomaly_score::INTEGER AS velocity_anomaly_score,
       weekend_anomaly_flag::INTEGER AS weekend_anomaly_flag
FROM scored
