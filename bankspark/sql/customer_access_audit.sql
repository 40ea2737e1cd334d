-- Who looked up which customer: the words of a query that are customer ids.
WITH named AS (
    SELECT DISTINCT query_id, user_name, start_time,
           unnest(regexp_split_to_array(query_text, '[^A-Za-z0-9_]+')) AS customer_id
    FROM query_log
)
SELECT customer_id, user_name, count(*)::BIGINT AS query_count, min(start_time) AS first_access,
       max(start_time) AS last_access
FROM named WHERE regexp_full_match(customer_id, 'CUST_[0-9]{9}') GROUP BY ALL
