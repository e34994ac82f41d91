-- PubMed and PubMed Central ids from the last line of extra that starts with
-- the label (any case), a colon, white space (JavaScript's set) and the id.
WITH bodies AS (
    SELECT DISTINCT pull_id, data.key AS key, data.extra AS extra FROM item_records WHERE data.key IS NOT NULL
), lines AS (
    SELECT pull_id, key, string_split(extra, chr(10)) AS ls FROM bodies
)
SELECT pull_id, key,
       list_filter(list_transform(ls, lambda l: regexp_extract(l,
           '^(?i:PMID):[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+([^\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+)', 1)),
           lambda x: x <> '')[-1] AS pmid,
       list_filter(list_transform(ls, lambda l: regexp_extract(l,
           '^(?i:PMCID):[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+([^\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+)', 1)),
           lambda x: x <> '')[-1] AS pmcid
FROM lines
