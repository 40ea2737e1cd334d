-- Facts appended by a first load over all dates.
{marts}
)
SELECT transaction_key, customer_key, transaction_id, customer_id, transaction_date, transaction_amount,
       credit_amount, debit_amount, risk_score, fraud_score, is_flagged_transaction
FROM facts
