-- One row profiling the score feed.
WITH cur AS (SELECT * FROM credit_scores WHERE score_type = 'Current' AND credit_score IS NOT NULL),
dist AS (
    SELECT map_from_entries(list(struct_pack(k := risk_category, v := n))) AS m FROM (
        SELECT risk_category, count(*)::BIGINT AS n FROM credit_scores
        WHERE score_type = 'Current' AND risk_category IS NOT NULL GROUP BY 1)
)
SELECT (SELECT count(*) FROM credit_scores)::BIGINT AS total_records,
       (SELECT count(DISTINCT customer_id) FROM credit_scores)::BIGINT AS unique_customers,
       (SELECT list_sort(list(DISTINCT bureau_name) FILTER (WHERE bureau_name IS NOT NULL)) FROM credit_scores)
           AS bureaus_covered,
       (SELECT min(score_date) FROM credit_scores) AS earliest_score_date,
       (SELECT max(score_date) FROM credit_scores) AS latest_score_date,
       (SELECT avg(credit_score::DOUBLE) FROM cur) AS mean_score,
       (SELECT quantile_cont(credit_score::DOUBLE, 0.5) FROM cur) AS median_score,
       (SELECT stddev_samp(credit_score::DOUBLE) FROM cur) AS std_score,
       (SELECT min(credit_score) FROM cur) AS min_score, (SELECT max(credit_score) FROM cur) AS max_score,
       (SELECT m FROM dist) AS risk_category_distribution
