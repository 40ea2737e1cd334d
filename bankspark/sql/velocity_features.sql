-- Each transaction of the seven days up to 2025-12-31 23:59:59 with its customer's trailing activity.
WITH t AS (
    SELECT * FROM bank_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, account_id DESC NULLS LAST,
                 transaction_date DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST,
                 merchant_category DESC NULLS LAST, description DESC NULLS LAST, channel DESC NULLS LAST) = 1
), w AS (
    SELECT * FROM t
    WHERE transaction_date >= TIMESTAMP '2025-12-24 00:00:00'
      AND transaction_date <= TIMESTAMP '2025-12-31 23:59:59'
)
SELECT transaction_id, customer_id, transaction_date AS transaction_timestamp, amount, merchant_category,
       channel, description, abs(amount) AS transaction_amount,
       hour(transaction_date)::INTEGER AS transaction_hour, dayofweek(transaction_date)::INTEGER AS day_of_week,
       count(*) OVER (PARTITION BY customer_id ORDER BY transaction_date
                      RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)::BIGINT AS transactions_last_hour,
       count(*) OVER w24::BIGINT AS transactions_last_24h,
       (sum(abs(amount)) OVER w24)::DECIMAL(25, 2) AS amount_last_24h,
       count(DISTINCT merchant_category) OVER w24::BIGINT AS unique_merchants_24h
FROM w
WINDOW w24 AS (PARTITION BY customer_id ORDER BY transaction_date
               RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
