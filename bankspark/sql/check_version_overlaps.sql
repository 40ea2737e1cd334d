-- Ordered pairs of overlapping current versions of one customer.
{marts}
)
SELECT count(*)::BIGINT AS overlapping_count
FROM dim a JOIN dim b ON a.customer_id = b.customer_id AND a.customer_key <> b.customer_key
WHERE a.is_current AND b.is_current AND a.effective_date <= b.expiration_date
  AND b.effective_date <= a.expiration_date
