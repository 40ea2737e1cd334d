-- Staged customers per quality flag with each flag's share, 2 places, half away from zero.
WITH latest AS (
    SELECT * FROM customer_profiles
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY loaded_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 email DESC NULLS LAST, phone DESC NULLS LAST, date_of_birth DESC NULLS LAST,
                 address DESC NULLS LAST, city DESC NULLS LAST, province DESC NULLS LAST,
                 postal_code DESC NULLS LAST, sin DESC NULLS LAST, customer_since DESC NULLS LAST,
                 account_status DESC NULLS LAST) = 1
), flagged AS (
    SELECT CASE WHEN email IS NOT NULL AND NOT (email LIKE '%@%.%') THEN 'INVALID_EMAIL'
                WHEN date_of_birth > DATE '2025-12-31' THEN 'INVALID_DOB'
                WHEN customer_since > DATE '2025-12-31' THEN 'INVALID_START_DATE'
                ELSE 'VALID' END AS data_quality_flag
    FROM latest
)
SELECT data_quality_flag, count(*)::BIGINT AS record_count,
       round(100 * count(*)::DECIMAL(38, 10) / sum(count(*)) OVER (), 2)::DOUBLE AS percentage
FROM flagged GROUP BY data_quality_flag
