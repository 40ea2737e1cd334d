-- Valid, active staged customers with age, tenure, segment and their current Equifax score.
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
