-- Per complete pull: distinct item bodies, keys in its version map, distinct
-- tombstoned item keys and distinct collections; zero when absent.
WITH pulls AS (
    SELECT DISTINCT user_or_group_prefix, pull_id, library_version FROM pull_marks
), bodies AS (
    SELECT pull_id, count(DISTINCT data.key) AS n FROM item_records GROUP BY pull_id
), listed AS (
    SELECT pull_id, any_value(cardinality(versions)) AS n FROM version_maps GROUP BY pull_id
), removed AS (
    SELECT pull_id, count(DISTINCT key) AS n
    FROM (SELECT pull_id, unnest(from_json(json_extract(deleted, '$.items'), '["VARCHAR"]')) AS key FROM deletion_logs)
    GROUP BY pull_id
), colls AS (
    SELECT pull_id, count(DISTINCT data.key) AS n FROM collection_records GROUP BY pull_id
)
SELECT p.pull_id, p.user_or_group_prefix, p.library_version AS version,
       coalesce(b.n, 0) AS bodies, coalesce(l.n, 0) AS listed, coalesce(r.n, 0) AS tombstones, coalesce(c.n, 0) AS collections
FROM pulls p
LEFT JOIN bodies b USING (pull_id) LEFT JOIN listed l USING (pull_id)
LEFT JOIN removed r USING (pull_id) LEFT JOIN colls c USING (pull_id)
