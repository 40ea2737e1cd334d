-- Every transaction archived with city, country and risk score at 2025-12-31 23:59:59.
WITH base AS (
    WITH latest AS (
        SELECT * FROM customer_profiles
        QUALIFY row_number() OVER (
            PARTITION BY customer_id
            ORDER BY loaded_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                     email DESC NULLS LAST, phone DESC NULLS LAST, date_of_birth DESC NULLS LAST,
                     address DESC NULLS LAST, city DESC NULLS LAST, province DESC NULLS LAST,
                     postal_code DESC NULLS LAST, sin DESC NULLS LAST, customer_since DESC NULLS LAST,
                     account_status DESC NULLS LAST) = 1
    ), staged AS (
        SELECT customer_id, upper(trim(first_name, ' ')) AS first_name, upper(trim(last_name, ' ')) AS last_name,
               customer_since, account_status, date_of_birth,
               CASE WHEN email IS NOT NULL AND NOT (email LIKE '%@%.%') THEN 'INVALID_EMAIL'
                    WHEN date_of_birth > DATE '2025-12-31' THEN 'INVALID_DOB'
                    WHEN customer_since > DATE '2025-12-31' THEN 'INVALID_START_DATE'
                    ELSE 'VALID' END AS data_quality_flag
        FROM latest
    ), score AS (
        SELECT customer_id, credit_score, risk_category FROM credit_scores
        WHERE bureau_name = 'Equifax' AND score_type = 'Current'
        QUALIFY row_number() OVER (
            PARTITION BY customer_id
            ORDER BY score_date DESC NULLS LAST, credit_score DESC NULLS LAST, risk_category DESC NULLS LAST) = 1
    )
    SELECT s.customer_id, s.first_name, s.last_name, s.customer_since, s.account_status,
           CASE WHEN 2025 - year(s.date_of_birth) >= 65 THEN 'Senior Banking'
                WHEN 2025 - year(s.date_of_birth) >= 45 THEN 'Established Banking'
                WHEN 2025 - year(s.date_of_birth) >= 30 THEN 'Prime Banking'
                ELSE 'Young Professional' END AS customer_segment,
           (2025 - year(s.customer_since))::INTEGER AS customer_tenure_years,
           (2025 - year(s.date_of_birth))::INTEGER AS customer_age,
           c.credit_score, c.risk_category AS bureau_risk_category
    FROM staged s LEFT JOIN score c USING (customer_id)
    WHERE s.data_quality_flag = 'VALID' AND s.account_status = 'Active'
), behavior AS (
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
), last_dates AS (
    SELECT customer_id, CAST(max(transaction_date) AS DATE) AS last_transaction_date
    FROM (SELECT * FROM bank_transactions
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, account_id DESC NULLS LAST,
                     transaction_date DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST,
                     merchant_category DESC NULLS LAST, description DESC NULLS LAST, channel DESC NULLS LAST) = 1)
    WHERE transaction_date <= TIMESTAMP '2025-12-31 23:59:59'
    GROUP BY customer_id
), tiers AS (
    SELECT b.*, h.total_transactions, h.avg_transaction_amount, h.transaction_volatility,
           h.recent_transactions, h.large_transactions, l.last_transaction_date,
           CASE WHEN b.credit_score >= 800 THEN 1 WHEN b.credit_score >= 750 THEN 2 WHEN b.credit_score >= 700 THEN 3
                WHEN b.credit_score >= 650 THEN 4 WHEN b.credit_score >= 600 THEN 5 WHEN b.credit_score >= 550 THEN 6
                ELSE 7 END AS credit_risk_tier,
           CASE WHEN b.customer_tenure_years >= 10 THEN 1 WHEN b.customer_tenure_years >= 5 THEN 2
                WHEN b.customer_tenure_years >= 2 THEN 3 WHEN b.customer_tenure_years >= 1 THEN 4 ELSE 5 END
               AS tenure_risk_tier,
           CASE WHEN h.transaction_volatility <= 100 THEN 1 WHEN h.transaction_volatility <= 500 THEN 2
                WHEN h.transaction_volatility <= 1000 THEN 3 WHEN h.transaction_volatility <= 2000 THEN 4
                ELSE 5 END AS behavior_risk_tier,
           CASE WHEN h.recent_transactions >= 20 THEN 1 WHEN h.recent_transactions >= 10 THEN 2
                WHEN h.recent_transactions >= 5 THEN 3 WHEN h.recent_transactions >= 1 THEN 4 ELSE 5 END
               AS activity_risk_tier,
           CASE WHEN (coalesce(h.online_usage, 0) > 0)::INT + (coalesce(h.mobile_usage, 0) > 0)::INT
                     + (coalesce(h.atm_usage, 0) > 0)::INT + (coalesce(h.branch_usage, 0) > 0)::INT >= 3 THEN 1
                WHEN (coalesce(h.online_usage, 0) > 0)::INT + (coalesce(h.mobile_usage, 0) > 0)::INT
                     + (coalesce(h.atm_usage, 0) > 0)::INT + (coalesce(h.branch_usage, 0) > 0)::INT = 2 THEN 2
                WHEN coalesce(h.total_transactions, 0) > 0 THEN 3 ELSE 5 END AS channel_risk_tier
    FROM base b LEFT JOIN behavior h USING (customer_id) LEFT JOIN last_dates l USING (customer_id)
), profile AS (
    SELECT *, (credit_risk_tier + tenure_risk_tier + behavior_risk_tier + activity_risk_tier
               + channel_risk_tier)::INTEGER AS composite_risk_score
    FROM tiers
), staged_rows AS (
    WITH latest AS (
        SELECT * FROM customer_profiles
        QUALIFY row_number() OVER (
            PARTITION BY customer_id
            ORDER BY loaded_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                     email DESC NULLS LAST, phone DESC NULLS LAST, date_of_birth DESC NULLS LAST,
                     address DESC NULLS LAST, city DESC NULLS LAST, province DESC NULLS LAST,
                     postal_code DESC NULLS LAST, sin DESC NULLS LAST, customer_since DESC NULLS LAST,
                     account_status DESC NULLS LAST) = 1
    )
    SELECT customer_id, upper(trim(first_name, ' ')) AS first_name, upper(trim(last_name, ' ')) AS last_name,
           lower(trim(email, ' ')) AS email, phone, date_of_birth, address, city, province, postal_code, sin,
           customer_since, account_status, TIMESTAMP '2025-12-31 23:59:59' AS processed_at,
           CASE WHEN email IS NOT NULL AND NOT (email LIKE '%@%.%') THEN 'INVALID_EMAIL'
                WHEN date_of_birth > DATE '2025-12-31' THEN 'INVALID_DOB'
                WHEN customer_since > DATE '2025-12-31' THEN 'INVALID_START_DATE'
                ELSE 'VALID' END AS data_quality_flag
    FROM latest
), txn AS (
    SELECT * FROM bank_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, account_id DESC NULLS LAST,
                 transaction_date DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST,
                 merchant_category DESC NULLS LAST, description DESC NULLS LAST, channel DESC NULLS LAST) = 1
), archive AS (
    SELECT t.transaction_id, t.customer_id, t.account_id, t.transaction_date, t.amount, t.transaction_type,
           t.merchant_category, t.channel, t.description, 'Canada' AS location_country, s.city AS location_city,
           coalesce(p.composite_risk_score, 0)::INTEGER AS risk_score, DATE '2025-12-31' AS processed_date,
           year(t.transaction_date)::INTEGER AS archive_year, month(t.transaction_date)::INTEGER AS archive_month
    FROM txn t LEFT JOIN staged_rows s USING (customer_id) LEFT JOIN profile p USING (customer_id)
)
SELECT * FROM archive
