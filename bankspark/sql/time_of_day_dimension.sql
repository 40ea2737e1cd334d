-- The 96 quarter hours of a day.
WITH q AS (SELECT range::INTEGER AS k FROM range(96))
SELECT k AS time_key, k // 4 AS hour_24,
       CASE WHEN k // 4 = 0 THEN 12 WHEN k // 4 <= 12 THEN k // 4 ELSE k // 4 - 12 END AS hour_12,
       (k % 4) * 15 AS minute,
       CASE WHEN k // 4 < 12 THEN 'AM' ELSE 'PM' END AS am_pm,
       CASE WHEN k // 4 BETWEEN 6 AND 11 THEN 'Morning' WHEN k // 4 BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN k // 4 BETWEEN 18 AND 21 THEN 'Evening' ELSE 'Night' END AS time_period,
       CASE WHEN k // 4 BETWEEN 9 AND 17 THEN 'Business Hours' ELSE 'After Hours' END AS business_hours
FROM q
