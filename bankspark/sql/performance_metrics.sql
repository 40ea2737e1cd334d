-- Warehouse queries of the seven days up to 2025-12-31 23:59:59, slowest first.
SELECT * FROM query_log
WHERE start_time BETWEEN TIMESTAMP '2025-12-24 23:59:59' AND TIMESTAMP '2025-12-31 23:59:59'
  AND warehouse_name IS NOT NULL
ORDER BY execution_time DESC NULLS LAST
