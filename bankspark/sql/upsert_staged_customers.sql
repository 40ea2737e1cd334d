-- All INSERT changes applied to the staged table at 2025-12-31 23:59:59.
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
), wins AS (
    SELECT * FROM customer_changes WHERE action = 'INSERT'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY loaded_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 email DESC NULLS LAST, phone DESC NULLS LAST, date_of_birth DESC NULLS LAST,
                 address DESC NULLS LAST, city DESC NULLS LAST, province DESC NULLS LAST,
                 postal_code DESC NULLS LAST, sin DESC NULLS LAST, customer_since DESC NULLS LAST,
                 account_status DESC NULLS LAST, action DESC NULLS LAST, is_update DESC NULLS LAST) = 1
), w AS (
    SELECT customer_id, upper(trim(first_name, ' ')) AS first_name, upper(trim(last_name, ' ')) AS last_name,
           lower(trim(email, ' ')) AS email, phone, date_of_birth, address, city, province, postal_code, sin,
           customer_since, account_status, TIMESTAMP '2025-12-31 23:59:59' AS processed_at,
           CASE WHEN email IS NOT NULL AND NOT (email LIKE '%@%.%') THEN 'INVALID_EMAIL'
                WHEN date_of_birth > DATE '2025-12-31' THEN 'INVALID_DOB' ELSE 'VALID' END AS data_quality_flag
    FROM wins
)
SELECT coalesce(s.customer_id, w.customer_id) AS customer_id,
       CASE WHEN w.customer_id IS NOT NULL THEN w.first_name ELSE s.first_name END AS first_name,
       CASE WHEN w.customer_id IS NOT NULL THEN w.last_name ELSE s.last_name END AS last_name,
       CASE WHEN w.customer_id IS NOT NULL THEN w.email ELSE s.email END AS email,
       CASE WHEN s.customer_id IS NOT NULL THEN s.phone ELSE w.phone END AS phone,
       CASE WHEN s.customer_id IS NOT NULL THEN s.date_of_birth ELSE w.date_of_birth END AS date_of_birth,
       CASE WHEN s.customer_id IS NOT NULL THEN s.address ELSE w.address END AS address,
       CASE WHEN s.customer_id IS NOT NULL THEN s.city ELSE w.city END AS city,
       CASE WHEN s.customer_id IS NOT NULL THEN s.province ELSE w.province END AS province,
       CASE WHEN s.customer_id IS NOT NULL THEN s.postal_code ELSE w.postal_code END AS postal_code,
       CASE WHEN s.customer_id IS NOT NULL THEN s.sin ELSE w.sin END AS sin,
       CASE WHEN s.customer_id IS NOT NULL THEN s.customer_since ELSE w.customer_since END AS customer_since,
       CASE WHEN s.customer_id IS NOT NULL THEN s.account_status ELSE w.account_status END AS account_status,
       CASE WHEN w.customer_id IS NOT NULL THEN w.processed_at ELSE s.processed_at END AS processed_at,
       CASE WHEN s.customer_id IS NOT NULL THEN s.data_quality_flag ELSE w.data_quality_flag END AS data_quality_flag
FROM staged s FULL OUTER JOIN w ON s.customer_id = w.customer_id
