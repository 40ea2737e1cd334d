-- Email masked for a role without clearance: two characters, '****', the last '@' and the domain.
SELECT customer_id, loaded_at,
       CASE WHEN email IS NULL THEN NULL
            WHEN strpos(email, '@') > 0
                 AND length(email) - strpos(reverse(email), '@') >= 2
                 AND NOT regexp_matches(email, '[\n\r]')
            THEN left(email, 2) || '****' || substr(email, length(email) - strpos(reverse(email), '@') + 1)
            ELSE '****' END AS email_masked
FROM customer_profiles
