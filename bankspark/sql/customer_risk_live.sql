-- 0-100 live risk points of every active staged customer at 2025-12-31 23:59:59.
WITH latest AS (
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
)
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
