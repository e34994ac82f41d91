-- Trial-run cap: per library, its 100 smallest changed keys (every cursor 0)
-- in code-point order, with how many of its changed keys were left out.
WITH pulls AS (
    SELECT DISTINCT user_or_group_prefix, pull_id,
           CASE WHEN regexp_full_match(library_version, '[0-9]+') THEN TRY_CAST(library_version AS BIGINT) END AS version
    FROM pull_marks
), entries AS (
    SELECT DISTINCT pull_id, key, version
    FROM (SELECT pull_id, unnest(map_keys(versions)) AS key, unnest(map_values(versions)) AS version FROM version_maps)
), changed AS (
    SELECT DISTINCT p.user_or_group_prefix, e.key
    FROM pulls p JOIN entries e USING (pull_id)
    WHERE p.version > 0 AND e.version > 0
), ranked AS (
    SELECT user_or_group_prefix, key,
           row_number() OVER (PARTITION BY user_or_group_prefix ORDER BY key) AS rn,
           count(*) OVER (PARTITION BY user_or_group_prefix) AS total
    FROM changed
)
SELECT user_or_group_prefix, key, greatest(total - 100, 0) AS skipped FROM ranked WHERE rn <= 100
