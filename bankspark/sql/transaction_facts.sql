-- Transaction facts over all dates at 2025-12-31 23:59:59, keys resolved to -1 when unknown.
{marts}
)
SELECT * FROM facts
