-- One platform health verdict at 2025-12-31 23:59:59.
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
), f AS (
    SELECT max(loaded_at) AS last_data_load FROM (
        SELECT loaded_at FROM customer_profiles UNION ALL SELECT loaded_at FROM customer_changes)
    WHERE loaded_at <= TIMESTAMP '2025-12-31 23:59:59'
), q AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE data_quality_flag = 'VALID') AS valid FROM staged
), p AS (
    SELECT count(*) AS queries_last_hour,
           round((avg(execution_time) / 1000)::DECIMAL(38, 12), 2)::DOUBLE AS avg_query_time_seconds
    FROM query_log
    WHERE start_time BETWEEN TIMESTAMP '2025-12-31 22:59:59' AND TIMESTAMP '2025-12-31 23:59:59'
      AND warehouse_name IS NOT NULL
), s AS (
    SELECT coalesce(f.last_data_load >= TIMESTAMP '2025-12-31 21:59:59', false) AS fresh,
           q.valid * 100 >= q.n * 95.0 AS good, coalesce(p.avg_query_time_seconds <= 30, false) AS fast,
           f.last_data_load, q.n, p.queries_last_hour, p.avg_query_time_seconds
    FROM f, q, p
)
SELECT CASE WHEN fresh THEN 'HEALTHY' ELSE 'STALE' END AS data_freshness_status,
       CASE WHEN good THEN 'HEALTHY' ELSE 'DEGRADED' END AS data_quality_status,
       CASE WHEN fast THEN 'HEALTHY' ELSE 'SLOW' END AS query_performance_status,
       CASE WHEN fresh AND good AND fast THEN 'HEALTHY' WHEN NOT fresh OR NOT good THEN 'DEGRADED' ELSE 'WARNING' END
           AS overall_platform_health,
       n::BIGINT AS total_customer_records, last_data_load, avg_query_time_seconds,
       queries_last_hour::BIGINT AS queries_last_hour, TIMESTAMP '2025-12-31 23:59:59' AS health_check_time
FROM s
