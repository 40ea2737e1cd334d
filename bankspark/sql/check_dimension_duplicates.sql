-- Dimension rows that repeat a (customer, effective date) pair.
{marts}
)
SELECT (count(*) - count(DISTINCT (customer_id, effective_date)))::BIGINT AS duplicate_count FROM dim
