-- Readable libraries: the key owner's own library when its access allows it,
-- and every listed group, with the group's name kept exactly.
SELECT '/users/' || CAST(userID AS VARCHAR) AS user_or_group_prefix, 'My Library' AS name
FROM api_account
WHERE access.user.library
UNION ALL
SELECT DISTINCT '/groups/' || CAST(id AS VARCHAR) AS user_or_group_prefix, data.name AS name
FROM group_list
