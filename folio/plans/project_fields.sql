-- Each distinct item body projected onto one column per canonical catalogue
-- field, '' as null, with no aliasing or trimming. No body carries
-- programmingLanguage, so its column is all null.
SELECT DISTINCT pull_id, data.key AS key,
       nullif(data.title, '') AS title,
       nullif(data.abstractNote, '') AS abstract_note,
       nullif(data.publicationTitle, '') AS publication_title,
       nullif(data.volume, '') AS volume,
       nullif(data.issue, '') AS issue,
       nullif(data.pages, '') AS pages,
       nullif(data.date, '') AS date,
       nullif(data.series, '') AS series,
       nullif(data.journalAbbreviation, '') AS journal_abbreviation,
       nullif(data.language, '') AS language,
       nullif(data.DOI, '') AS doi,
       nullif(data.ISSN, '') AS issn,
       nullif(data.ISBN, '') AS isbn,
       nullif(data.shortTitle, '') AS short_title,
       nullif(data.url, '') AS url,
       nullif(data.accessDate, '') AS access_date,
       nullif(data.archive, '') AS archive,
       nullif(data.archiveLocation, '') AS archive_location,
       nullif(data.libraryCatalog, '') AS library_catalog,
       nullif(data.callNumber, '') AS call_number,
       nullif(data.rights, '') AS rights,
       nullif(data.extra, '') AS extra,
       nullif(data.edition, '') AS edition,
       nullif(data.place, '') AS place,
       nullif(data.publisher, '') AS publisher,
       nullif(data.numPages, '') AS num_pages,
       nullif(data.type, '') AS type,
       nullif(data.medium, '') AS medium,
       nullif(data.number, '') AS number,
       nullif(data.conferenceName, '') AS conference_name,
       nullif(data.court, '') AS court,
       nullif(data.meetingName, '') AS meeting_name,
       nullif(data.versionNumber, '') AS version_number,
       CAST(NULL AS VARCHAR) AS programming_language
FROM item_records
WHERE data.key IS NOT NULL
