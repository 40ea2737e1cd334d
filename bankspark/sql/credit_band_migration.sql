-- Monthly moves of bureau scores between risk bands.
WITH monthly AS (
    SELECT customer_id, upper(trim(bureau_name, ' ')) AS bureau, CAST(date_trunc('month', score_date) AS DATE) AS score_month,
           credit_score AS score
    FROM credit_scores WHERE credit_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, bureau, score_month
                               ORDER BY score_date DESC, credit_score DESC) = 1
), moves AS (
    SELECT *, lag(score) OVER (PARTITION BY customer_id, bureau ORDER BY score_month) AS old FROM monthly
)
SELECT score_month,
       CASE WHEN old BETWEEN 800 AND 900 THEN 'VERY_LOW' WHEN old BETWEEN 750 AND 799 THEN 'LOW'
            WHEN old BETWEEN 650 AND 749 THEN 'MEDIUM' WHEN old BETWEEN 600 AND 649 THEN 'MEDIUM_HIGH'
            WHEN old BETWEEN 550 AND 599 THEN 'HIGH' WHEN old BETWEEN 300 AND 549 THEN 'VERY_HIGH'
            ELSE 'UNKNOWN' END AS from_band,
       CASE WHEN score BETWEEN 800 AND 900 THEN 'VERY_LOW' WHEN score BETWEEN 750 AND 799 THEN 'LOW'
            WHEN score BETWEEN 650 AND 749 THEN 'MEDIUM' WHEN score BETWEEN 600 AND 649 THEN 'MEDIUM_HIGH'
            WHEN score BETWEEN 550 AND 599 THEN 'HIGH' WHEN score BETWEEN 300 AND 549 THEN 'VERY_HIGH'
            ELSE 'UNKNOWN' END AS to_band,
       count(*)::BIGINT AS series_count, avg(score - old) AS average_change
FROM moves WHERE old IS NOT NULL GROUP BY ALL
