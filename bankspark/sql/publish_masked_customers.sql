-- The staged table with SIN and email masked for a role without clearance.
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
)
SELECT customer_id, first_name, last_name,
       CASE WHEN email IS NULL THEN NULL
            WHEN strpos(email, '@') > 0 AND length(email) - strpos(reverse(email), '@') >= 2
                 AND NOT regexp_matches(email, '[\n\r]')
            THEN left(email, 2) || '****' || substr(email, length(email) - strpos(reverse(email), '@') + 1)
            ELSE '****' END AS email,
       phone, 'XXX-XXX-' || right(sin, 3) AS sin, account_status, data_quality_flag
FROM staged
