-- Customers at high or critical live risk with medium or high anomalies.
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
), composite AS (
    SELECT *, (CASE WHEN z > 3 THEN 3 WHEN z > 2 THEN 2 WHEN z > 1.5 THEN 1 ELSE 0 END
               + time_anomaly_score + velocity_anomaly_score + large_transaction_flag + weekend_anomaly_flag)
              ::INTEGER AS composite_anomaly_score
    FROM scored
), anomalies AS (
    SELECT transaction_id, customer_id, CAST(transaction_timestamp AS DATE) AS transaction_date, transaction_timestamp,
           amount, merchant_category, channel, description, transaction_hour, round(z, 2) AS amount_z_score,
           time_anomaly_score::INTEGER AS time_anomaly_score, velocity_anomaly_score::INTEGER AS velocity_anomaly_score,
           large_transaction_flag::INTEGER AS large_transaction_flag, weekend_anomaly_flag::INTEGER AS weekend_anomaly_flag,
           composite_anomaly_score,
           CASE WHEN composite_anomaly_score >= 5 THEN 'HIGH_RISK' WHEN composite_anomaly_score >= 3 THEN 'MEDIUM_RISK'
                ELSE 'LOW_RISK' END AS fraud_risk_level,
           list_filter([CASE WHEN z > 3 THEN 'AMOUNT_OUTLIER' END,
                        CASE WHEN time_anomaly_score >= 2 THEN 'TIME_ANOMALY' END,
                        CASE WHEN velocity_anomaly_score >= 2 THEN 'VELOCITY_ALERT' END,
                        CASE WHEN large_transaction_flag = 1 THEN 'LARGE_TRANSACTION' END,
                        CASE WHEN weekend_anomaly_flag = 1 THEN 'WEEKEND_ANOMALY' END], lambda x: x IS NOT NULL)
               AS alert_flags,
           transactions_last_hour, transactions_last_24h, amount_last_24h,
           TIMESTAMP '2025-12-31 23:59:59' AS analyzed_at
    FROM composite
    WHERE composite_anomaly_score > 0
), latest AS (
    SELECT * FROM customer_profiles
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY loaded_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 email DESC NULLS LAST, phone DESC NULLS LAST, date_of_birth DESC NULLS LAST,
                 address DESC NULLS LAST, city DESC NULLS LAST, province DESC NULLS LAST,
                 postal_code DESC NULLS LAST, sin DESC NULLS LAST, customer_since DESC NULLS LAST,
                 account_status DESC NULLS LAST) = 1
), score AS (
    SELECT customer_id, credit_score, risk_category FROM credit_scores
    WHERE bureau_name = 'Equifax' AND score_type = 'Current'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY score_date DESC NULLS LAST, credit_score DESC NULLS LAST, risk_category DESC NULLS LAST) = 1
), t AS (
    SELECT * FROM bank_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, account_id DESC NULLS LAST,
                 transaction_date DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST,
                 merchant_category DESC NULLS LAST, description DESC NULLS LAST, channel DESC NULLS LAST) = 1
), act AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE abs(amount) > 5000) AS large,
           max(transaction_date) AS last_ts, stddev_samp(amount::DOUBLE) AS vol
    FROM t
    WHERE transaction_date BETWEEN TIMESTAMP '2025-12-30 23:59:59' AND TIMESTAMP '2025-12-31 23:59:59'
    GROUP BY customer_id
), j AS (
    SELECT l.customer_id, c.credit_score AS score, a.large, a.vol, coalesce(a.n, 0) AS n, a.last_ts,
           (CASE WHEN c.credit_score < 600 THEN 40 WHEN c.credit_score < 700 THEN 20 ELSE 0 END
            + CASE WHEN a.large > 3 THEN 30 WHEN a.large > 1 THEN 15 ELSE 0 END
            + CASE WHEN a.vol > 2000 THEN 20 WHEN a.vol > 1000 THEN 10 ELSE 0 END
            + CASE WHEN coalesce(a.n, 0) > 20 THEN 10 WHEN coalesce(a.n, 0) = 0 THEN 15 ELSE 0 END)::INTEGER AS points
    FROM latest l LEFT JOIN score c USING (customer_id) LEFT JOIN act a USING (customer_id)
    WHERE l.account_status = 'Active'
), live AS (
    SELECT customer_id, points AS risk_score,
           CASE WHEN points >= 70 THEN 'CRITICAL' WHEN points >= 50 THEN 'HIGH' WHEN points >= 30 THEN 'MEDIUM'
                ELSE 'LOW' END AS risk_category,
           last_ts AS last_transaction_date, large::BIGINT AS suspicious_activity_count,
           CASE WHEN score > 0 THEN round((vol / score * 100)::DECIMAL(38, 12), 2)::DOUBLE END AS credit_utilization,
           list_filter([CASE WHEN points >= 40 THEN 'LOW_CREDIT_SCORE' END,
                        CASE WHEN large > 1 THEN 'LARGE_TRANSACTIONS' END,
                        CASE WHEN vol > 1000 THEN 'HIGH_VOLATILITY' END,
                        CASE WHEN n > 15 THEN 'HIGH_FREQUENCY' END], lambda x: x IS NOT NULL) AS risk_factors,
           TIMESTAMP '2025-12-31 23:59:59' AS scored_at
    FROM j
)
SELECT l.customer_id, l.risk_score, l.risk_category, count(*)::BIGINT AS flagged_anomalies,
       max(a.composite_anomaly_score) AS max_anomaly_score, max(a.transaction_timestamp) AS last_anomaly_time
FROM live l JOIN anomalies a USING (customer_id)
WHERE l.risk_category IN ('HIGH', 'CRITICAL') AND a.fraud_risk_level IN ('HIGH_RISK', 'MEDIUM_RISK')
GROUP BY 1, 2, 3
