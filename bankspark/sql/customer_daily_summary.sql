-- Facts summarised per customer and day.
{marts}
)
SELECT customer_key, strftime(transaction_date, '%Y%m%d')::INTEGER AS date_key, customer_id,
       transaction_date AS summary_date, count(*)::BIGINT AS transaction_count,
       sum(credit_amount)::DECIMAL(25, 2) AS total_credit_amount, sum(debit_amount)::DECIMAL(25, 2) AS total_debit_amount,
       sum(transaction_amount)::DECIMAL(25, 2) AS net_transaction_amount,
       count(*) FILTER (WHERE channel_key = 1)::BIGINT AS atm_transactions,
       count(*) FILTER (WHERE channel_key = 2)::BIGINT AS online_transactions,
       count(*) FILTER (WHERE channel_key = 3)::BIGINT AS mobile_transactions,
       count(*) FILTER (WHERE channel_key = 4)::BIGINT AS branch_transactions,
       count(*) FILTER (WHERE risk_score > 70)::BIGINT AS high_risk_transactions,
       count(*) FILTER (WHERE is_flagged_transaction)::BIGINT AS flagged_transactions,
       max(abs_transaction_amount) AS max_transaction_amount,
       count(DISTINCT channel_key) FILTER (WHERE channel_key <> -1)::BIGINT AS channels_used,
       count(DISTINCT merchant_key) FILTER (WHERE merchant_key <> -1)::BIGINT AS merchant_categories_used
FROM facts GROUP BY customer_key, customer_id, transaction_date
