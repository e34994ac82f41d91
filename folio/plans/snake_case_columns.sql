-- Column name of each catalogue field: '_' between a lower-case letter and
-- the upper-case letter after it, then lower-cased.
SELECT pos, field, lower(regexp_replace(field, '([a-z])([A-Z])', '\1_\2', 'g')) AS column
FROM field_list
