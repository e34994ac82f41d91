-- Pulls with landed pages but no completion mark; item_rows counts their
-- item pages, repeats included.
WITH pages AS (
    SELECT user_or_group_prefix, pull_id FROM version_maps
    UNION ALL SELECT user_or_group_prefix, pull_id FROM deletion_logs
    UNION ALL SELECT user_or_group_prefix, pull_id FROM collection_records
    UNION ALL SELECT user_or_group_prefix, pull_id FROM item_records
), pending AS (
    SELECT pull_id, min(user_or_group_prefix) AS user_or_group_prefix
    FROM pages
    WHERE pull_id NOT IN (SELECT pull_id FROM pull_marks)
    GROUP BY pull_id
), item_pages AS (
    SELECT pull_id, count(*) AS n FROM item_records GROUP BY pull_id
)
SELECT p.user_or_group_prefix, p.pull_id, coalesce(i.n, 0) AS item_rows
FROM pending p LEFT JOIN item_pages i USING (pull_id)
