-- The delivered customer feed as appended to the raw layer.
SELECT customer_id, first_name, last_name, email, phone, date_of_birth, address, city, province, postal_code, sin,
       customer_since, account_status, coalesce(loaded_at, TIMESTAMP '2025-12-31 23:59:59') AS loaded_at
FROM customer_profiles
