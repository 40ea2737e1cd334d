-- Every raw transaction with its calendar day and month.
SELECT transaction_id, customer_id, account_id, CAST(transaction_date AS DATE) AS transaction_date,
       CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month,
       transaction_date AS transaction_timestamp, transaction_type, amount, merchant_category, description, channel
FROM bank_transactions
