-- One row per account: the master's attributes, else owner and opening date of the first transaction.
SELECT CASE WHEN regexp_full_match(coalesce(m.account_id, f.account_id), 'ACC_[0-9]{10}')
                THEN TRY_CAST(substr(coalesce(m.account_id, f.account_id), 5) AS BIGINT)
                ELSE 4611686018427387904 + ('0x' || substr(md5(coalesce(m.account_id, f.account_id)), 1, 15))::BIGINT END AS account_key,
           coalesce(m.account_id, f.account_id) AS account_id,
           CASE WHEN m.account_id IS NOT NULL THEN m.customer_id ELSE f.first_customer END AS customer_id,
           m.account_type, m.account_status,
           CASE WHEN m.account_id IS NOT NULL THEN m.account_opened_date ELSE CAST(f.first_date AS DATE) END
               AS account_opened_date,
           m.account_closed_date, m.product_category, m.product_subcategory, m.is_primary_account,
           m.credit_limit, m.interest_rate
    FROM accounts m
    FULL OUTER JOIN (
        SELECT account_id, min(transaction_date) AS first_date,
               arg_min(customer_id, (transaction_date, customer_id)) AS first_customer
        FROM bank_transactions WHERE account_id IS NOT NULL GROUP BY account_id
    ) f ON m.account_id = f.account_id
