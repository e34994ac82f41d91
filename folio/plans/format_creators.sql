-- Creators of regular items as their non-empty name parts joined by ', ';
-- null for notes and attachments, [] when the list is missing.
SELECT DISTINCT pull_id, data.key AS key,
       CASE WHEN data.itemType IN ('note', 'attachment') THEN NULL
            ELSE coalesce(
                list_transform(data.creators, lambda c: concat_ws(', ', nullif(c.name, ''), nullif(c.lastName, ''), nullif(c.firstName, ''))),
                []::VARCHAR[])
       END AS creators
FROM item_records
WHERE data.key IS NOT NULL
