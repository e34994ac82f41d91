-- Landed item rows, repeats kept, with the body's core fields unchanged.
SELECT user_or_group_prefix, pull_id, library_version, data.key AS key, data.version AS version,
       data.itemType AS item_type, data.deleted AS deleted_raw, data.parentItem AS parent_item
FROM item_records
