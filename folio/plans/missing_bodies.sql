-- Keys each complete pull lists in its version map with no item body in the
-- same pull.
WITH pulls AS (
    SELECT DISTINCT user_or_group_prefix, pull_id FROM pull_marks
), listed AS (
    SELECT DISTINCT pull_id, key, version
    FROM (SELECT pull_id, unnest(map_keys(versions)) AS key, unnest(map_values(versions)) AS version FROM version_maps)
), arrived AS (
    SELECT DISTINCT pull_id, data.key AS key FROM item_records WHERE data.key IS NOT NULL
)
SELECT p.user_or_group_prefix, l.pull_id, l.key, l.version
FROM pulls p JOIN listed l USING (pull_id)
WHERE NOT EXISTS (SELECT 1 FROM arrived a WHERE a.pull_id = l.pull_id AND a.key = l.key)
