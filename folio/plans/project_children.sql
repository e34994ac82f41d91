-- Notes and attachments: parent link, and file name, link mode, note text and
-- content type moved into reused catalogue columns; '' counts as missing.
SELECT DISTINCT pull_id, data.key AS key, data.itemType AS item_type,
       nullif(data.parentItem, '') AS parent_item, nullif(data.filename, '') AS place,
       nullif(data.linkMode, '') AS archive_location, nullif(data.note, '') AS abstract_note,
       nullif(data.contentType, '') AS type, nullif(data.title, '') AS title, nullif(data.url, '') AS url
FROM item_records
WHERE data.key IS NOT NULL AND data.itemType IN ('note', 'attachment')
