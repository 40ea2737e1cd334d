-- Facts whose customer key is neither -1 nor a key of the dimension.
{marts}
)
SELECT count(*)::BIGINT AS orphan_count FROM facts f
WHERE f.customer_key IS NULL OR (f.customer_key <> -1 AND f.customer_key NOT IN (SELECT customer_key FROM dim))
