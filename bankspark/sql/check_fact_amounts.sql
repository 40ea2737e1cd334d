-- Facts with a missing or implausible amount, or with both a credit and a debit part.
{marts}
)
SELECT count(*) FILTER (WHERE transaction_amount IS NULL OR abs(transaction_amount) > 1000000
                        OR (credit_amount > 0 AND debit_amount > 0))::BIGINT AS invalid_amounts
FROM facts
