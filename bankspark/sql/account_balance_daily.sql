-- Daily balances of every account from the whole fact history.
{marts}
), daily AS (
    SELECT account_id, transaction_date, sum(credit_amount) AS daily_credits, sum(debit_amount) AS daily_debits,
           count(*) AS n
    FROM facts WHERE account_id IS NOT NULL GROUP BY 1, 2
), run AS (
    SELECT *, sum(daily_credits - daily_debits) OVER (PARTITION BY account_id ORDER BY transaction_date
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing
    FROM daily
)
SELECT coalesce(a.account_key, -1) AS account_key, strftime(r.transaction_date, '%Y%m%d')::INTEGER AS date_key,
       coalesce(d.customer_key, -1) AS customer_key, r.account_id, r.transaction_date AS balance_date,
       (r.closing - (r.daily_credits - r.daily_debits))::DECIMAL(25, 2) AS opening_balance,
       r.closing::DECIMAL(25, 2) AS closing_balance,
       (r.closing + coalesce(a.credit_limit, 0))::DECIMAL(25, 2) AS available_balance,
       r.daily_credits::DECIMAL(25, 2) AS daily_credits, r.daily_debits::DECIMAL(25, 2) AS daily_debits,
       r.n::BIGINT AS daily_transaction_count, a.credit_limit,
       CASE WHEN a.credit_limit IS NOT NULL AND a.credit_limit <> 0
            THEN least(round((greatest(-r.closing, 0) * 100 / a.credit_limit)::DECIMAL(38, 12), 2), 999.99) END::DECIMAL(5, 2)
           AS credit_utilization_pct
FROM run r LEFT JOIN acct a USING (account_id)
LEFT JOIN dim d ON d.customer_id = a.customer_id AND d.is_current
