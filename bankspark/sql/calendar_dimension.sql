-- The calendar from 2019-01-01 to 2029-12-31.
WITH days AS (
    SELECT CAST(range AS DATE) AS d FROM range(DATE '2019-01-01', DATE '2030-01-01', INTERVAL 1 DAY)
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS date_actual, day(d)::INTEGER AS day_of_month,
       dayofweek(d)::INTEGER AS day_of_week, strftime(d, '%a') AS day_of_week_name,
       dayofyear(d)::INTEGER AS day_of_year, weekofyear(d)::INTEGER AS week_of_year,
       (d - ((dayofweek(d) + 6) % 7)::INTEGER) AS week_start_date,
       (d - ((dayofweek(d) + 6) % 7)::INTEGER + 6) AS week_end_date,
       month(d)::INTEGER AS month_number, strftime(d, '%b') AS month_name, strftime(d, '%Y-%m') AS month_year,
       CAST(date_trunc('month', d) AS DATE) AS first_day_of_month, last_day(d) AS last_day_of_month,
       quarter(d)::INTEGER AS quarter_number, 'Q' || quarter(d) AS quarter_name,
       year(d) || '-Q' || quarter(d) AS quarter_year,
       CAST(date_trunc('quarter', d) AS DATE) AS first_day_of_quarter,
       last_day(CAST(date_trunc('quarter', d) + INTERVAL 2 MONTH AS DATE)) AS last_day_of_quarter,
       year(d)::INTEGER AS year_number, CAST(date_trunc('year', d) AS DATE) AS first_day_of_year,
       make_date(year(d), 12, 31) AS last_day_of_year,
       dayofweek(d) IN (0, 6) AS is_weekend,
       strftime(d, '%m-%d') IN ('01-01', '07-01', '12-25', '12-26') AS is_holiday,
       NOT (dayofweek(d) IN (0, 6)) AND NOT (strftime(d, '%m-%d') IN ('01-01', '07-01', '12-25', '12-26'))
           AS is_business_day,
       CASE strftime(d, '%m-%d') WHEN '01-01' THEN 'New Year''s Day' WHEN '07-01' THEN 'Canada Day'
            WHEN '12-25' THEN 'Christmas Day' WHEN '12-26' THEN 'Boxing Day' END AS holiday_name,
       (CASE WHEN month(d) >= 4 THEN year(d) + 1 ELSE year(d) END)::INTEGER AS fiscal_year,
       ceil((CASE WHEN month(d) >= 4 THEN month(d) - 3 ELSE month(d) + 9 END) / 3)::INTEGER AS fiscal_quarter,
       (CASE WHEN month(d) >= 4 THEN month(d) - 3 ELSE month(d) + 9 END)::INTEGER AS fiscal_month
FROM days
