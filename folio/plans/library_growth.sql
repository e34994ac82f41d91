-- Per library and month, keys whose first listing in a complete pull of the
-- library landed in that month.
WITH pulls AS (
    SELECT DISTINCT user_or_group_prefix, pull_id, landed_at FROM pull_marks
), listed AS (
    SELECT DISTINCT pull_id, key FROM (SELECT pull_id, unnest(map_keys(versions)) AS key FROM version_maps)
), firsts AS (
    SELECT p.user_or_group_prefix, l.key, min(p.landed_at) AS first_seen
    FROM pulls p JOIN listed l USING (pull_id)
    GROUP BY 1, 2
)
SELECT user_or_group_prefix, CAST(date_trunc('month', first_seen) AS DATE) AS month, count(*) AS new_keys
FROM firsts GROUP BY 1, 2
