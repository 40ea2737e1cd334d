-- The delivered transaction feed as appended to the raw layer.
SELECT transaction_id, customer_id, account_id, transaction_date, transaction_type, amount, merchant_category,
       description, channel, coalesce(loaded_at, TIMESTAMP '2025-12-31 23:59:59') AS loaded_at
FROM bank_transactions
