-- The current Equifax score per customer: latest date, then highest score, then greatest category.
SELECT customer_id, credit_score, score_date, risk_category
FROM credit_scores
WHERE bureau_name = 'Equifax' AND score_type = 'Current'
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY score_date DESC NULLS LAST, credit_score DESC NULLS LAST, risk_category DESC NULLS LAST) = 1
