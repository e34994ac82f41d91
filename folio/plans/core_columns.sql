-- Core stored columns of each distinct item body: the trash flag is the raw
-- text's truthiness, and a missing collection list is empty.
SELECT DISTINCT pull_id, data.key AS key, user_or_group_prefix, data.itemType AS item_type,
       coalesce(data.deleted NOT IN ('', '0', 'false'), false) AS deleted,
       coalesce(data.collections, []::VARCHAR[]) AS collections
FROM item_records
WHERE data.key IS NOT NULL
