-- Every score row with its fixed inclusive band.
SELECT customer_id, bureau_name, score_date, score_type, credit_score,
       CASE WHEN credit_score BETWEEN 800 AND 900 THEN 'VERY_LOW'
            WHEN credit_score BETWEEN 750 AND 799 THEN 'LOW'
            WHEN credit_score BETWEEN 650 AND 749 THEN 'MEDIUM'
            WHEN credit_score BETWEEN 600 AND 649 THEN 'MEDIUM_HIGH'
            WHEN credit_score BETWEEN 550 AND 599 THEN 'HIGH'
            WHEN credit_score BETWEEN 300 AND 549 THEN 'VERY_HIGH'
            ELSE 'UNKNOWN' END AS bureau_risk_band
FROM credit_scores
