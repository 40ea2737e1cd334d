-- SIN masked for a role without clearance.
SELECT customer_id, loaded_at, 'XXX-XXX-' || right(sin, 3) AS sin_masked FROM customer_profiles
