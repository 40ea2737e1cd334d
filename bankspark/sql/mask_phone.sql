-- Phone masked for a role without clearance: fully hidden, even when null.
SELECT customer_id, loaded_at, 'XXX-XXX-XXXX' AS phone_masked FROM customer_profiles
