-- Keys deleted since each library's cursor (as in changed_keys): the distinct
-- strings of the items array of each applied pull's deletion payload.
WITH pulls AS (
    SELECT DISTINCT user_or_group_prefix, pull_id, landed_at,
           CASE WHEN regexp_full_match(library_version, '[0-9]+') THEN TRY_CAST(library_version AS BIGINT) END AS version
    FROM pull_marks
), cursors AS (
    SELECT user_or_group_prefix, max(version) AS cursor
    FROM pulls WHERE landed_at < TIMESTAMP '2024-07-01 00:00:00'
    GROUP BY user_or_group_prefix
), applied AS (
    SELECT p.user_or_group_prefix, p.pull_id
    FROM pulls p LEFT JOIN cursors c USING (user_or_group_prefix)
    WHERE p.version > coalesce(c.cursor, 0)
), removed AS (
    SELECT DISTINCT pull_id, key
    FROM (SELECT pull_id, unnest(from_json(json_extract(deleted, '$.items'), '["VARCHAR"]')) AS key FROM deletion_logs)
    WHERE key IS NOT NULL
)
SELECT a.user_or_group_prefix, a.pull_id, r.key
FROM applied a JOIN removed r USING (pull_id)
