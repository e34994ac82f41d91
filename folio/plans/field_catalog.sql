-- The ordered canonical catalogue: each field folded to its canonical field
-- through the alias table (type-specific alias, canonical field), one row per
-- canonical field with its smallest position and its column name.
WITH aliases(alias, canonical) AS (
    VALUES
        ('dictionaryTitle', 'publicationTitle'),
        ('encyclopediaTitle', 'publicationTitle'),
        ('proceedingsTitle', 'publicationTitle'),
        ('programTitle', 'publicationTitle'),
        ('forumTitle', 'publicationTitle'),
        ('blogTitle', 'publicationTitle'),
        ('websiteTitle', 'publicationTitle'),
        ('bookTitle', 'publicationTitle'),
        ('presentationType', 'type'),
        ('postType', 'type'),
        ('mapType', 'type'),
        ('reportType', 'type'),
        ('websiteType', 'type'),
        ('genre', 'type'),
        ('manuscriptType', 'type'),
        ('letterType', 'type'),
        ('thesisType', 'type'),
        ('company', 'publisher'),
        ('network', 'publisher'),
        ('studio', 'publisher'),
        ('label', 'publisher'),
        ('institution', 'publisher'),
        ('distributor', 'publisher'),
        ('university', 'publisher'),
        ('audioFileType', 'medium'),
        ('audioRecordingFormat', 'medium'),
        ('artworkMedium', 'medium'),
        ('videoRecordingFormat', 'medium'),
        ('interviewMedium', 'medium'),
        ('episodeNumber', 'number'),
        ('publicLawNumber', 'number'),
        ('patentNumber', 'number'),
        ('documentNumber', 'number'),
        ('docketNumber', 'number'),
        ('billNumber', 'number'),
        ('reportNumber', 'number'),
        ('reporterVolume', 'volume'),
        ('codeVolume', 'volume'),
        ('firstPage', 'pages'),
        ('codePages', 'pages'),
        ('dateEnacted', 'date'),
        ('issueDate', 'date'),
        ('dateDecided', 'date'),
        ('subject', 'title'),
        ('nameOfAct', 'title'),
        ('caseName', 'title')
), folded AS (
    SELECT coalesce(a.canonical, f.field) AS field, f.pos
    FROM field_list f LEFT JOIN aliases a ON a.alias = f.field
)
SELECT field, lower(regexp_replace(field, '([a-z])([A-Z])', '\1_\2', 'g')) AS column, min(pos) AS pos
FROM folded
GROUP BY field
