-- The four mart checks as PASS / FAIL rows.
{marts}
), checks AS (
    SELECT 'DIM_CUSTOMER' AS table_name, 'Duplicate Check' AS check_type,
           (SELECT count(*) - count(DISTINCT (customer_id, effective_date)) FROM dim) AS n,
           'Found duplicate customer records' AS fail_text, 'No duplicates found' AS pass_text
    UNION ALL
    SELECT 'DIM_CUSTOMER', 'SCD Integrity',
           (SELECT count(*) FROM dim a JOIN dim b ON a.customer_id = b.customer_id AND a.customer_key <> b.customer_key
            WHERE a.is_current AND b.is_current AND a.effective_date <= b.expiration_date
              AND b.effective_date <= a.expiration_date),
           'Found overlapping SCD records', 'SCD integrity maintained'
    UNION ALL
    SELECT 'FACT_TRANSACTIONS_DAILY', 'Orphan Records',
           (SELECT count(*) FROM facts f WHERE f.customer_key IS NULL
              OR (f.customer_key <> -1 AND f.customer_key NOT IN (SELECT customer_key FROM dim))),
           'Found transactions without customer dimension', 'All transactions have valid customers'
    UNION ALL
    SELECT 'FACT_TRANSACTIONS_DAILY', 'Amount Validation',
           (SELECT count(*) FROM facts WHERE transaction_amount IS NULL OR abs(transaction_amount) > 1000000
              OR (credit_amount > 0 AND debit_amount > 0)),
           'Found transactions with invalid amounts', 'All amounts are valid'
)
SELECT table_name, check_type, CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS check_result, n::BIGINT AS record_count,
       CASE WHEN n > 0 THEN fail_text ELSE pass_text END AS issue_description
FROM checks
