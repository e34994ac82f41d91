-- Keys changed since each library's cursor: the highest numeric version among
-- its pulls marked before 2024-07-01, else 0. Only complete pulls above the
-- cursor count, and only map entries whose version exceeds it.
WITH pulls AS (
    SELECT DISTINCT user_or_group_prefix, pull_id, landed_at,
           CASE WHEN regexp_full_match(library_version, '[0-9]+') THEN TRY_CAST(library_version AS BIGINT) END AS version
    FROM pull_marks
), cursors AS (
    SELECT user_or_group_prefix, max(version) AS cursor
    FROM pulls WHERE landed_at < TIMESTAMP '2024-07-01 00:00:00'
    GROUP BY user_or_group_prefix
), applied AS (
    SELECT p.user_or_group_prefix, p.pull_id, coalesce(c.cursor, 0) AS cursor
    FROM pulls p LEFT JOIN cursors c USING (user_or_group_prefix)
    WHERE p.version > coalesce(c.cursor, 0)
), entries AS (
    SELECT DISTINCT pull_id, key, version
    FROM (SELECT pull_id, unnest(map_keys(versions)) AS key, unnest(map_values(versions)) AS version FROM version_maps)
)
SELECT a.user_or_group_prefix, a.pull_id, e.key, e.version
FROM applied a JOIN entries e USING (pull_id)
WHERE e.version > a.cursor
