-- Collections added, removed, renamed or moved between each complete pull
-- with a numeric version and the library's pull before it (by version, then
-- pull id). A falsy parent counts as none; names compare null-safely.
WITH pulls AS (
    SELECT DISTINCT user_or_group_prefix, pull_id,
           CASE WHEN regexp_full_match(library_version, '[0-9]+') THEN TRY_CAST(library_version AS BIGINT) END AS version
    FROM pull_marks
), ordered AS (
    SELECT user_or_group_prefix, pull_id,
           lag(pull_id) OVER (PARTITION BY user_or_group_prefix ORDER BY version, pull_id) AS previous_pull
    FROM pulls WHERE version IS NOT NULL
), pairs AS (
    SELECT * FROM ordered WHERE previous_pull IS NOT NULL
), snapshot AS (
    SELECT DISTINCT pull_id, data.key AS key, data.name AS name,
           CASE WHEN data.parentCollection IN ('', '0', 'false') THEN NULL ELSE data.parentCollection END AS parent
    FROM collection_records WHERE data.key IS NOT NULL
), new_side AS (
    SELECT p.user_or_group_prefix, p.pull_id, p.previous_pull, s.key, s.name, s.parent
    FROM pairs p JOIN snapshot s ON s.pull_id = p.pull_id
), old_side AS (
    SELECT p.user_or_group_prefix, p.pull_id, p.previous_pull, s.key, s.name, s.parent
    FROM pairs p JOIN snapshot s ON s.pull_id = p.previous_pull
), joined AS (
    SELECT coalesce(n.user_or_group_prefix, o.user_or_group_prefix) AS user_or_group_prefix,
           coalesce(n.pull_id, o.pull_id) AS pull_id,
           coalesce(n.previous_pull, o.previous_pull) AS previous_pull,
           coalesce(n.key, o.key) AS key,
           n.key IS NOT NULL AS in_new, o.key IS NOT NULL AS in_old,
           o.name AS old_name, n.name AS new_name, o.parent AS old_parent, n.parent AS new_parent
    FROM new_side n FULL OUTER JOIN old_side o
      ON n.pull_id = o.pull_id AND n.previous_pull = o.previous_pull AND n.key = o.key
     AND n.user_or_group_prefix = o.user_or_group_prefix
)
SELECT user_or_group_prefix, pull_id, previous_pull, key, 'added' AS change, old_name, new_name, old_parent, new_parent
FROM joined WHERE in_new AND NOT in_old
UNION ALL
SELECT user_or_group_prefix, pull_id, previous_pull, key, 'removed', old_name, new_name, old_parent, new_parent
FROM joined WHERE in_old AND NOT in_new
UNION ALL
SELECT user_or_group_prefix, pull_id, previous_pull, key, 'renamed', old_name, new_name, old_parent, new_parent
FROM joined WHERE in_new AND in_old AND old_name IS DISTINCT FROM new_name
UNION ALL
SELECT user_or_group_prefix, pull_id, previous_pull, key, 'moved', old_name, new_name, old_parent, new_parent
FROM joined WHERE in_new AND in_old AND old_parent IS DISTINCT FROM new_parent
