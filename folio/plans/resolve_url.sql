-- An empty url filled from the PubMed Central id, else the DOI, else the
-- PubMed id; an id already starting with 'http' is used as it is.
WITH bodies AS (
    SELECT DISTINCT pull_id, data.key AS key, data.url AS url, data.DOI AS doi, data.extra AS extra
    FROM item_records WHERE data.key IS NOT NULL
), ids AS (
    SELECT pull_id, key, url, doi,
           list_filter(list_transform(string_split(extra, chr(10)), lambda l: regexp_extract(l,
               '^(?i:PMID):[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+([^\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+)', 1)),
               lambda x: x <> '')[-1] AS pmid,
           list_filter(list_transform(string_split(extra, chr(10)), lambda l: regexp_extract(l,
               '^(?i:PMCID):[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+([^\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+)', 1)),
               lambda x: x <> '')[-1] AS pmcid
    FROM bodies
)
SELECT pull_id, key,
       CASE WHEN coalesce(url, '') <> '' THEN url
            WHEN coalesce(pmcid, '') <> '' THEN
                CASE WHEN starts_with(pmcid, 'http') THEN pmcid ELSE 'https://www.ncbi.nlm.nih.gov/pmc/articles/' || pmcid || '/' END
            WHEN coalesce(doi, '') <> '' THEN
                CASE WHEN starts_with(doi, 'http') THEN doi ELSE 'https://doi.org/' || doi END
            WHEN coalesce(pmid, '') <> '' THEN
                CASE WHEN starts_with(pmid, 'http') THEN pmid ELSE 'https://www.ncbi.nlm.nih.gov/pubmed/' || pmid END
       END AS url
FROM ids
