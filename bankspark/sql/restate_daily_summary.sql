-- The restated summary rows of 2025-12-31.
{marts}
)
SELECT customer_key, strftime(transaction_date, '%Y%m%d')::INTEGER AS date_key, customer_id,
       transaction_date AS summary_date, count(*)::BIGINT AS transaction_count,
       sum(credit_amount)::DECIMAL(25, 2) AS total_credit_amount, sum(debit_amount)::DECIMAL(25, 2) AS total_debit_amount,
       sum(transaction_amount)::DECIMAL(25, 2) AS net_transaction_amount, max(abs_transaction_amount) AS max_transaction_amount
FROM facts WHERE transaction_date = DATE '2025-12-31'
GROUP BY customer_key, customer_id, transaction_date
