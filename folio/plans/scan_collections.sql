-- Landed collection rows, repeats kept, with a falsy parent as null.
SELECT user_or_group_prefix, pull_id, data.key AS key,
       CASE WHEN data.parentCollection IN ('', '0', 'false') THEN NULL ELSE data.parentCollection END AS parent_collection,
       data.name AS name
FROM collection_records
