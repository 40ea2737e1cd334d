-- Monthly fact volume by the region of the fact's customer version and by channel.
{marts}
)
SELECT year(f.transaction_date)::INTEGER AS year_number, month(f.transaction_date)::INTEGER AS month_number,
       coalesce(d.region, 'Unknown') AS region, coalesce(c.channel_name, 'Unknown') AS channel_name,
       count(*)::BIGINT AS transaction_count, sum(f.credit_amount)::DECIMAL(25, 2) AS total_credits,
       sum(f.debit_amount)::DECIMAL(25, 2) AS total_debits, count(DISTINCT f.customer_id)::BIGINT AS unique_customers
FROM facts f LEFT JOIN dim d USING (customer_key) LEFT JOIN channels c USING (channel_key)
GROUP BY 1, 2, 3, 4
