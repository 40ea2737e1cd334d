-- Monthly account statements, from a balance for every account and day.
{marts}
), span AS (
    SELECT account_id, date_trunc('month', min(transaction_date)) AS first_day
    FROM facts WHERE account_id IS NOT NULL GROUP BY account_id
), days AS (
    SELECT account_id, CAST(unnest(generate_series(first_day, TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
    FROM span
), daily AS (
    SELECT account_id, transaction_date AS day, sum(credit_amount) AS credits, sum(debit_amount) AS debits, count(*) AS n
    FROM facts WHERE account_id IS NOT NULL AND transaction_date <= DATE '2025-12-31' GROUP BY ALL
), balances AS (
    SELECT account_id, day, coalesce(credits, 0) AS credits, coalesce(debits, 0) AS debits, coalesce(n, 0) AS n,
           sum(coalesce(credits - debits, 0)) OVER (PARTITION BY account_id ORDER BY day) AS balance
    FROM days LEFT JOIN daily USING (account_id, day)
)
SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS statement_month,
       arg_min(balance - credits + debits, day)::DECIMAL(25, 2) AS opening_balance,
       sum(credits)::DECIMAL(25, 2) AS total_credits, sum(debits)::DECIMAL(25, 2) AS total_debits,
       sum(n)::BIGINT AS transaction_count, arg_max(balance, day)::DECIMAL(25, 2) AS closing_balance,
       sum(balance)::DOUBLE / count(*) AS average_daily_balance,
       count(*) FILTER (WHERE balance < 0)::INTEGER AS overdrawn_days
FROM balances GROUP BY ALL
