-- Valid staged customers as the dimension snapshot of 2025-12-31.
WITH staged AS (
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
), score AS (
    SELECT customer_id, credit_score, risk_category FROM credit_scores
    WHERE bureau_name = 'Equifax' AND score_type = 'Current'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY score_date DESC NULLS LAST, credit_score DESC NULLS LAST, risk_category DESC NULLS LAST) = 1
), snapshot AS (
    SELECT s.customer_id, s.first_name, s.last_name, s.first_name || ' ' || s.last_name AS full_name,
           CASE WHEN email IS NULL THEN NULL
                   WHEN strpos(email, '@') > 0 AND length(email) - strpos(reverse(email), '@') >= 2
                        AND NOT regexp_matches(email, '[\n\r]')
                   THEN left(email, 2) || '****' || substr(email, length(email) - strpos(reverse(email), '@') + 1)
                   ELSE '****' END AS email_masked,
           'XXX-XXX-XXXX' AS phone_masked, s.date_of_birth,
           CASE WHEN 2025 - year(s.date_of_birth) < 25 THEN '18-24' WHEN 2025 - year(s.date_of_birth) < 35 THEN '25-34'
                WHEN 2025 - year(s.date_of_birth) < 45 THEN '35-44' WHEN 2025 - year(s.date_of_birth) < 55 THEN '45-54'
                WHEN 2025 - year(s.date_of_birth) < 65 THEN '55-64' ELSE '65+' END AS age_group,
           (2025 - year(s.date_of_birth))::INTEGER AS customer_age, s.address, s.city, s.province, s.postal_code,
           CASE WHEN s.province IN ('ON', 'QC') THEN 'Central' WHEN s.province IN ('BC', 'AB', 'SK', 'MB') THEN 'Western'
                WHEN s.province IN ('NB', 'NS', 'PE', 'NL') THEN 'Atlantic' ELSE 'Northern' END AS region,
           s.customer_since, (2025 - year(s.customer_since))::INTEGER AS customer_tenure_years,
           CASE WHEN 2025 - year(s.customer_since) >= 10 THEN 'Long-term (10+ years)'
                WHEN 2025 - year(s.customer_since) >= 5 THEN 'Established (5-9 years)'
                WHEN 2025 - year(s.customer_since) >= 2 THEN 'Developing (2-4 years)' ELSE 'New (0-1 years)' END
               AS tenure_category,
           CASE WHEN 2025 - year(s.date_of_birth) >= 65 THEN 'Senior Banking'
                WHEN 2025 - year(s.date_of_birth) >= 45 THEN 'Established Banking'
                WHEN 2025 - year(s.date_of_birth) >= 30 THEN 'Prime Banking' ELSE 'Young Professional' END
               AS customer_segment,
           s.account_status, c.credit_score, c.risk_category,
           CASE WHEN c.credit_score >= 750 THEN 1 WHEN c.credit_score >= 650 THEN 2 WHEN c.credit_score >= 550 THEN 3
                ELSE 4 END AS risk_tier
    FROM staged s LEFT JOIN score c USING (customer_id)
    WHERE s.data_quality_flag = 'VALID'
)
SELECT * FROM snapshot
