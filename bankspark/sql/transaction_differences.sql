WITH seen AS (
    SELECT *, (loaded_at - INTERVAL 2 HOUR - INTERVAL 1 MICROSECOND)::DATE AS night FROM bank_transactions
), kept AS (
    SELECT *, lead(night) OVER (PARTITION BY transaction_id ORDER BY night) AS next_night
    FROM (
        SELECT * FROM seen
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id, night
            ORDER BY loaded_at DESC, customer_id DESC NULLS LAST, account_id DESC NULLS LAST, transaction_date DESC NULLS LAST,
                     transaction_type DESC NULLS LAST, amount DESC NULLS LAST, merchant_category DESC NULLS LAST,
                     description DESC NULLS LAST, channel DESC NULLS LAST) = 1
    )
), loaded AS (
    SELECT * FROM kept
    WHERE transaction_date::DATE >= night AND (next_night IS NULL OR transaction_date::DATE < next_night)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY night) = 1
), feed AS (
    SELECT * FROM kept WHERE next_night IS NULL
), compared AS (
    SELECT f.transaction_id,
           CASE WHEN l.transaction_id IS NULL THEN 'MISSING' ELSE 'CHANGED' END AS difference,
           CASE WHEN l.transaction_id IS NULL THEN [] ELSE list_filter([
               CASE WHEN f.customer_id IS DISTINCT FROM l.customer_id THEN 'customer_id' END,
               CASE WHEN f.account_id IS DISTINCT FROM l.account_id THEN 'account_id' END,
               CASE WHEN f.transaction_date IS DISTINCT FROM l.transaction_date THEN 'transaction_date' END,
               CASE WHEN f.transaction_type IS DISTINCT FROM l.transaction_type THEN 'transaction_type' END,
               CASE WHEN f.amount IS DISTINCT FROM l.amount THEN 'amount' END,
               CASE WHEN f.description IS DISTINCT FROM l.description THEN 'description' END
           ], lambda x: x IS NOT NULL) END AS changed_columns,
           f.transaction_date::DATE AS feed_date, l.transaction_date::DATE AS fact_date,
           f.amount AS feed_amount, l.amount AS fact_amount
    FROM feed f LEFT JOIN loaded l USING (transaction_id)
)
SELECT * FROM compared WHERE difference = 'MISSING' OR len(changed_columns) > 0
