-- Daily credits per warehouse against a 100-credit monthly budget.
WITH daily AS (
    SELECT CAST(start_time AS DATE) AS usage_date, warehouse_name,
           CAST(sum(credits_used) AS DECIMAL(28, 6)) AS credits_used
    FROM warehouse_metering GROUP BY 1, 2
), per_day AS (
    SELECT usage_date, sum(credits_used) AS day_total FROM daily GROUP BY 1
), mtd AS (
    SELECT usage_date,
           CAST(sum(day_total) OVER (PARTITION BY date_trunc('month', usage_date) ORDER BY usage_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28, 6))
               AS month_to_date_credits
    FROM per_day
)
SELECT d.usage_date, d.warehouse_name, d.credits_used, m.month_to_date_credits,
       CASE WHEN m.month_to_date_credits >= 90 THEN 'SUSPEND'
            WHEN m.month_to_date_credits >= 75 THEN 'NOTIFY' ELSE 'OK' END AS budget_status
FROM daily d JOIN mtd m USING (usage_date)
