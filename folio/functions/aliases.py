"""Lookup data for folding type-specific item fields into canonical ones.

These values must match the service's field model exactly.
"""

from __future__ import annotations

# Canonical field -> its type-specific aliases, highest precedence first.
# A non-empty alias overrides the canonical value; the canonical field itself
# is consulted last.
FIELD_ALIASES: dict[str, list[str]] = {
    "publicationTitle": [
        "dictionaryTitle",
        "encyclopediaTitle",
        "proceedingsTitle",
        "programTitle",
        "forumTitle",
        "blogTitle",
        "websiteTitle",
        "bookTitle",
    ],
    "type": [
        "presentationType",
        "postType",
        "mapType",
        "reportType",
        "websiteType",
        "genre",
        "manuscriptType",
        "letterType",
        "thesisType",
    ],
    "publisher": ["company", "network", "studio", "label", "institution", "distributor", "university"],
    "medium": ["audioFileType", "audioRecordingFormat", "artworkMedium", "videoRecordingFormat", "interviewMedium"],
    "number": [
        "episodeNumber",
        "publicLawNumber",
        "patentNumber",
        "documentNumber",
        "docketNumber",
        "billNumber",
        "reportNumber",
    ],
    "volume": ["reporterVolume", "codeVolume"],
    "pages": ["firstPage", "codePages"],
    "date": ["dateEnacted", "issueDate", "dateDecided"],
    "title": ["subject", "nameOfAct", "caseName"],
}

CANONICAL_FIELDS: list[str] = list(FIELD_ALIASES)
ALIAS_FIELDS: list[str] = [a for aliases in FIELD_ALIASES.values() for a in aliases]
ALIAS_TO_CANONICAL: dict[str, str] = {a: c for c, aliases in FIELD_ALIASES.items() for a in aliases}

# The conventional order of canonical fields in the stored item table and the
# published views. Catalogue fields not listed here follow, by catalogue order.
STORED_FIELD_ORDER: list[str] = [
    "title",
    "abstractNote",
    "publicationTitle",
    "volume",
    "issue",
    "pages",
    "date",
    "series",
    "journalAbbreviation",
    "language",
    "DOI",
    "ISSN",
    "ISBN",
    "shortTitle",
    "url",
    "accessDate",
    "archive",
    "archiveLocation",
    "libraryCatalog",
    "callNumber",
    "rights",
    "extra",
    "edition",
    "place",
    "publisher",
    "numPages",
    "type",
    "medium",
    "number",
    "conferenceName",
    "court",
    "meetingName",
    "versionNumber",
    "programmingLanguage",
]
