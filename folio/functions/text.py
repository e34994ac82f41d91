"""Scalar column expressions shared by the normaliser, the views and the reports.

Every function here builds a Spark ``Column`` from built-in expressions, so it
stays inside whole-stage code generation, except ``nfkc``: Spark SQL has no
Unicode normalisation, so that one step runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# White space as JavaScript's \s defines it: U+0009-U+000D, space, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000, U+FEFF.
JS_SPACE = r"[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
JS_NON_SPACE = r"[^\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"

# Link templates used to fill an empty url, by identifier.
PMCID_URL = "https://www.ncbi.nlm.nih.gov/pmc/articles/{}/"
DOI_URL = "https://doi.org/{}"
PMID_URL = "https://www.ncbi.nlm.nih.gov/pubmed/{}"

CHILD_TYPES = ("note", "attachment")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snake_case(name: Column | str) -> Column:
    """``abstractNote`` -> ``abstract_note``, ``DOI`` -> ``doi``.

    An underscore goes between each ASCII lower-case letter and the upper-case
    letter right after it, then ASCII letters are lower-cased; other
    characters are kept.
    """
    spaced = F.regexp_replace(col_of(name), "([a-z])([A-Z])", "$1_$2")
    return F.translate(spaced, ASCII_UPPER, ASCII_LOWER)


def snake_case_name(name: str) -> str:
    """``snake_case`` for a Python string, used to name columns when planning."""
    return re.sub("([a-z])([A-Z])", r"\1_\2", name).translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))


def empty_to_null(c: Column | str) -> Column:
    """'' becomes null; everything else, blanks included, is kept."""
    c = col_of(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def truthy_text(c: Column | str) -> Column:
    """Truthiness of a flag landed as text: null, '', '0' and 'false' are false."""
    c = col_of(c)
    return F.coalesce(~c.isin("", "0", "false"), F.lit(False))


def falsy_to_null(c: Column | str) -> Column:
    """A falsy reference (null, '', '0', 'false') becomes null, others stay."""
    c = col_of(c)
    return F.when(c.isin("", "0", "false"), F.lit(None)).otherwise(c)


def is_child_type(item_type: Column | str) -> Column:
    """True for notes and attachments, false otherwise (a null type too)."""
    return F.coalesce(col_of(item_type).isin(*CHILD_TYPES), F.lit(False))


def sort_utf16(arr: Column) -> Column:
    """Sort strings by UTF-16 code units, the order JavaScript's sort uses.

    Spark compares strings by UTF-8 bytes, which disagrees with UTF-16 on
    supplementary characters against U+E000-U+FFFF, so the sort key is the
    big-endian UTF-16 encoding (compared as unsigned bytes).
    """
    keyed = F.transform(arr, lambda s: F.struct(F.encode(s, "UTF-16BE").alias("k"), s.alias("v")))
    return F.transform(F.array_sort(keyed), lambda x: x["v"])


def labelled_id(extra: Column | str, label: str) -> Column:
    """The id after ``<label>:`` on the last matching line of a multi-line text.

    A line matches when it starts with the label in any case, then ':', at
    least one white-space character and the id, a run of non-white-space.
    """
    pattern = f"^(?i:{label}):{JS_SPACE}+({JS_NON_SPACE}+)"
    lines = F.split(col_of(extra), "\n", -1)
    ids = F.filter(F.transform(lines, lambda ln: F.regexp_extract(ln, pattern, 1)), lambda v: v != "")
    return F.try_element_at(ids, F.lit(-1))


def _link(ident: Column, template: str) -> Column:
    prefix, suffix = template.split("{}")
    return F.when(ident.startswith("http"), ident).otherwise(F.concat(F.lit(prefix), ident, F.lit(suffix)))


def resolved_url(url: Column, pmcid: Column, doi: Column, pmid: Column) -> Column:
    """Keep a non-empty url; else link the PMCID, else the DOI, else the PMID."""
    return F.coalesce(
        empty_to_null(url),
        _link(empty_to_null(pmcid), PMCID_URL),
        _link(empty_to_null(doi), DOI_URL),
        _link(empty_to_null(pmid), PMID_URL),
    )


def url_source(url: Column, pmcid: Column, doi: Column, pmid: Column) -> Column:
    """Which input ``resolved_url`` took: url, pmcid, doi, pmid or none."""
    return (
        F.when(empty_to_null(url).isNotNull(), F.lit("url"))
        .when(empty_to_null(pmcid).isNotNull(), F.lit("pmcid"))
        .when(empty_to_null(doi).isNotNull(), F.lit("doi"))
        .when(empty_to_null(pmid).isNotNull(), F.lit("pmid"))
        .otherwise(F.lit("none"))
    )


def mask_extra(extra: Column | str) -> Column:
    """'' when the text holds a colon anywhere, else unchanged; null stays null."""
    c = col_of(extra)
    return F.when(c.contains(":"), F.lit("")).otherwise(c)


def parse_delimiter(setting: str | None) -> str:
    """The join delimiter a setting names.

    ``comma`` (also the default when unset) is ', '; a string made only of
    ``cr`` and ``lf`` tokens, in any case, gives those characters in order.
    Anything else raises ``ValueError``.
    """
    if setting is None:
        return ", "
    s = setting.lower()
    if s == "comma":
        return ", "
    out = []
    i = 0
    while i < len(s):
        if s.startswith("cr", i):
            out.append("\r")
        elif s.startswith("lf", i):
            out.append("\n")
        else:
            raise ValueError(f"unknown delimiter setting {setting!r}: use 'comma' or a run of 'cr'/'lf'")
        i += 2
    if not out:
        raise ValueError("empty delimiter setting")
    return "".join(out)


@F.pandas_udf(T.StringType())
def nfkc(texts: pd.Series) -> pd.Series:
    """Unicode NFKC form, in Arrow batches; Spark SQL has no built-in for it."""
    return texts.map(lambda t: unicodedata.normalize("NFKC", t) if isinstance(t, str) else t)


def title_normal_form(title: Column | str) -> Column:
    """NFKC, lower-cased, white-space runs collapsed to one space, trimmed; '' as null."""
    c = F.lower(nfkc(col_of(title)))
    c = F.regexp_replace(c, f"{JS_SPACE}+", " ")
    c = F.regexp_replace(c, "^ | $", "")
    return empty_to_null(c)


def doi_normal_form(doi: Column | str) -> Column:
    """The DOI text from the first '10.' on, ASCII lower-cased; null without one."""
    c = col_of(doi)
    pos = F.instr(c, "10.")
    return F.when(pos > 0, F.translate(F.substring(c, pos, 1 << 30), ASCII_UPPER, ASCII_LOWER))


def first_year(date: Column | str) -> Column:
    """First run of exactly four ASCII digits not inside a longer digit run."""
    y = F.regexp_extract(col_of(date), "(?<![0-9])([0-9]{4})(?![0-9])", 1)
    return F.when(y != "", y.cast("int"))


def all_digits(c: Column | str) -> Column:
    return F.coalesce(col_of(c).rlike("^[0-9]+$"), F.lit(False))


def version_number(c: Column | str) -> Column:
    """A landed version header as a number, or null unless it is all digits."""
    c = col_of(c)
    return F.when(all_digits(c), c.try_cast("bigint"))
