WITH entries AS (
  SELECT user_key, day, t.tag AS tag, coalesce(t.weight, 0) AS weight
  FROM (SELECT user_key, day, unnest(tags) AS t FROM profile_store WHERE tags IS NOT NULL)
  WHERE t.tag IS NOT NULL
)
SELECT user_key, tag, CAST(sum(weight) AS BIGINT) AS weight, min(day) AS first_day, max(day) AS last_day
FROM entries GROUP BY user_key, tag
