-- Per library and calendar day of the completion mark: complete pulls, keys
-- listed in their version maps and distinct tombstoned item keys.
WITH pulls AS (
    SELECT DISTINCT user_or_group_prefix, pull_id, landed_at FROM pull_marks
), listed AS (
    SELECT pull_id, any_value(cardinality(versions)) AS n FROM version_maps GROUP BY pull_id
), removed AS (
    SELECT pull_id, count(DISTINCT key) AS n
    FROM (SELECT pull_id, unnest(from_json(json_extract(deleted, '$.items'), '["VARCHAR"]')) AS key FROM deletion_logs)
    GROUP BY pull_id
)
SELECT p.user_or_group_prefix, CAST(p.landed_at AS DATE) AS day, count(*) AS pulls,
       coalesce(sum(l.n), 0) AS changed_keys, coalesce(sum(r.n), 0) AS tombstones
FROM pulls p LEFT JOIN listed l USING (pull_id) LEFT JOIN removed r USING (pull_id)
GROUP BY 1, 2
