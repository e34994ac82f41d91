-- Readable libraries whose newest numeric landed version differs from the
-- cursor (highest version among pulls marked before 2024-07-01, else 0).
WITH pulls AS (
    SELECT DISTINCT user_or_group_prefix, pull_id, landed_at,
           CASE WHEN regexp_full_match(library_version, '[0-9]+') THEN TRY_CAST(library_version AS BIGINT) END AS version
    FROM pull_marks
), cursors AS (
    SELECT user_or_group_prefix, max(version) AS cursor
    FROM pulls WHERE landed_at < TIMESTAMP '2024-07-01 00:00:00'
    GROUP BY user_or_group_prefix
), remote AS (
    SELECT user_or_group_prefix, max(version) AS remote FROM pulls GROUP BY user_or_group_prefix
), readable AS (
    SELECT '/users/' || CAST(userID AS VARCHAR) AS user_or_group_prefix FROM api_account WHERE access.user.library
    UNION SELECT '/groups/' || CAST(id AS VARCHAR) FROM group_list
)
SELECT l.user_or_group_prefix, CAST(coalesce(c.cursor, 0) AS INTEGER) AS cursor, CAST(r.remote AS INTEGER) AS remote
FROM readable l
JOIN remote r USING (user_or_group_prefix)
LEFT JOIN cursors c USING (user_or_group_prefix)
WHERE r.remote IS NOT NULL AND r.remote <> coalesce(c.cursor, 0)
