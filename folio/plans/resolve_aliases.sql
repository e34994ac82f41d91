-- Regular items: each canonical field takes its first non-empty alias, in
-- precedence order, else its own value; '' and null count as empty.
SELECT DISTINCT pull_id, data.key AS key,
       coalesce(nullif(data.subject, ''), nullif(data.nameOfAct, ''), nullif(data.caseName, ''), nullif(data.title, '')) AS title,
       coalesce(nullif(data.dictionaryTitle, ''), nullif(data.encyclopediaTitle, ''), nullif(data.proceedingsTitle, ''),
                nullif(data.programTitle, ''), nullif(data.forumTitle, ''), nullif(data.blogTitle, ''),
                nullif(data.websiteTitle, ''), nullif(data.bookTitle, ''), nullif(data.publicationTitle, '')) AS publication_title,
       coalesce(nullif(data.presentationType, ''), nullif(data.postType, ''), nullif(data.mapType, ''),
                nullif(data.reportType, ''), nullif(data.websiteType, ''), nullif(data.genre, ''),
                nullif(data.manuscriptType, ''), nullif(data.letterType, ''), nullif(data.thesisType, ''),
                nullif(data.type, '')) AS type,
       coalesce(nullif(data.company, ''), nullif(data.network, ''), nullif(data.studio, ''), nullif(data.label, ''),
                nullif(data.institution, ''), nullif(data.distributor, ''), nullif(data.university, ''),
                nullif(data.publisher, '')) AS publisher,
       coalesce(nullif(data.audioFileType, ''), nullif(data.audioRecordingFormat, ''), nullif(data.artworkMedium, ''),
                nullif(data.videoRecordingFormat, ''), nullif(data.interviewMedium, ''), nullif(data.medium, '')) AS medium,
       coalesce(nullif(data.episodeNumber, ''), nullif(data.publicLawNumber, ''), nullif(data.patentNumber, ''),
                nullif(data.documentNumber, ''), nullif(data.docketNumber, ''), nullif(data.billNumber, ''),
                nullif(data.reportNumber, ''), nullif(data.number, '')) AS number,
       coalesce(nullif(data.reporterVolume, ''), nullif(data.codeVolume, ''), nullif(data.volume, '')) AS volume,
       coalesce(nullif(data.firstPage, ''), nullif(data.codePages, ''), nullif(data.pages, '')) AS pages,
       coalesce(nullif(data.dateEnacted, ''), nullif(data.issueDate, ''), nullif(data.dateDecided, ''), nullif(data.date, '')) AS date
FROM item_records
WHERE data.key IS NOT NULL AND (data.itemType IS NULL OR data.itemType NOT IN ('note', 'attachment'))
