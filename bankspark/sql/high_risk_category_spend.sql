-- Each customer's 90-day spending in high-risk categories and its share of their debits.
{marts}
), w AS (
    SELECT f.*, coalesce(m.is_high_risk, false) AS hr
    FROM facts f LEFT JOIN merchants m USING (merchant_key)
    WHERE f.transaction_date >= DATE '2025-10-02' AND f.transaction_timestamp <= TIMESTAMP '2025-12-31 23:59:59'
)
SELECT customer_id, count(*) FILTER (WHERE hr)::BIGINT AS high_risk_count,
       coalesce(sum(debit_amount) FILTER (WHERE hr), 0)::DECIMAL(25, 2) AS high_risk_debits,
       sum(debit_amount)::DECIMAL(25, 2) AS total_debits,
       CASE WHEN sum(debit_amount) <> 0
            THEN coalesce(sum(debit_amount) FILTER (WHERE hr), 0)::DOUBLE / sum(debit_amount)::DOUBLE END
           AS high_risk_share
FROM w GROUP BY customer_id HAVING count(*) FILTER (WHERE hr) > 0
