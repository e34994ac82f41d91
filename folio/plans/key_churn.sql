-- The hundred keys listed in the most complete pulls of their library; ties
-- by library then key in code-point order.
WITH pulls AS (
    SELECT DISTINCT user_or_group_prefix, pull_id FROM pull_marks
), listed AS (
    SELECT DISTINCT pull_id, key FROM (SELECT pull_id, unnest(map_keys(versions)) AS key FROM version_maps)
), churn AS (
    SELECT p.user_or_group_prefix, l.key, count(DISTINCT p.pull_id) AS changes
    FROM pulls p JOIN listed l USING (pull_id)
    GROUP BY 1, 2
), ranked AS (
    SELECT row_number() OVER (ORDER BY changes DESC, user_or_group_prefix, key) AS rank, user_or_group_prefix, key, changes
    FROM churn
)
SELECT CAST(rank AS INTEGER) AS rank, user_or_group_prefix, key, changes FROM ranked WHERE rank <= 100
