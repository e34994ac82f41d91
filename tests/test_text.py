"""Scalar column helpers on small rows, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from folio.functions import text


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_snake_case_matches_python_form(spark):
    names = ["abstractNote", "DOI", "ISBN", "archiveLocation", "aBC", "numPages", "x_y", "already_snake", "üA"]
    got = one_column(spark, names, text.snake_case)
    assert got == [text.snake_case_name(n) for n in names]
    assert got[:5] == ["abstract_note", "doi", "isbn", "archive_location", "a_bc"]


@pytest.mark.parametrize(
    "setting, expected",
    [(None, ", "), ("comma", ", "), ("Comma", ", "), ("CrLf", "\r\n"), ("crlfcrlf", "\r\n\r\n"), ("lf", "\n"), ("CR", "\r")],
)
def test_parse_delimiter(setting, expected):
    assert text.parse_delimiter(setting) == expected


@pytest.mark.parametrize("setting", ["tab", "crl", "", "comma,lf"])
def test_parse_delimiter_rejects_unknown(setting):
    with pytest.raises(ValueError):
        text.parse_delimiter(setting)


def test_truthy_and_falsy(spark):
    raw = ["1", "true", "0", "false", "", None, "yes", " 0"]
    assert one_column(spark, raw, text.truthy_text) == [True, True, False, False, False, False, True, True]
    assert one_column(spark, raw, text.falsy_to_null) == ["1", "true", None, None, None, None, "yes", " 0"]


def test_version_number(spark):
    raw = ["123", "W/123", "", "007", "1.5", None]
    assert one_column(spark, raw, text.version_number) == [123, None, None, 7, None, None]


def test_labelled_ids_follow_line_rules(spark):
    extras = [
        "PMID: 123\nPMCID: PMC9",
        "pmid: 1\nPmId: 2",  # the last matching line wins
        "PMID:7",  # no white space after the colon
        "PMID:\n7",
        " PMID: 7",  # leading blank
        "PMID: 7",
        "PMID: 5\r\nother: x",
        "PMCID:\tPMC1 trailing",
        None,
        "",
    ]
    pmid = one_column(spark, extras, lambda c: text.labelled_id(c, "PMID"))
    pmcid = one_column(spark, extras, lambda c: text.labelled_id(c, "PMCID"))
    assert pmid == ["123", "2", None, None, None, "7", "5", None, None, None]
    assert pmcid == ["PMC9", None, None, None, None, None, None, "PMC1", None, None]


def test_resolved_url_priority(spark):
    rows = [
        ("http://own", "PMC1", "10.1/x", "9"),
        ("", "PMC1", "10.1/x", "9"),
        (None, None, "10.1/x", "9"),
        ("", "", "", "9"),
        ("", None, "https://doi.org/10.2/y", None),
        ("", None, "HTTPS://DOI.ORG/10.2/Y", None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "url string, pmcid string, doi string, pmid string")
    cols = [F.col(c) for c in ("url", "pmcid", "doi", "pmid")]
    got = df.select(text.resolved_url(*cols).alias("u"), text.url_source(*cols).alias("s")).collect()
    assert [tuple(r) for r in got] == [
        ("http://own", "url"),
        ("https://www.ncbi.nlm.nih.gov/pmc/articles/PMC1/", "pmcid"),
        ("https://doi.org/10.1/x", "doi"),
        ("https://www.ncbi.nlm.nih.gov/pubmed/9", "pmid"),
        ("https://doi.org/10.2/y", "doi"),
        ("https://doi.org/HTTPS://DOI.ORG/10.2/Y", "doi"),
        (None, "none"),
    ]


def test_mask_extra(spark):
    assert one_column(spark, ["a:b", "plain", "", None, ":"], text.mask_extra) == ["", "plain", "", None, ""]


def test_title_normal_form(spark):
    titles = ["  Hello   World ", "ＦＵＬＬ width", "Tab\tand　ideographic", "", "   ", None, "Straße"]
    got = one_column(spark, titles, text.title_normal_form)
    assert got == ["hello world", "full width", "tab and ideographic", None, None, None, "straße"]


def test_doi_normal_form(spark):
    dois = ["10.1000/ABC", "https://doi.org/10.1000/abc", "HTTPS://DOI.ORG/10.1000/Abc", "", None, "no doi here"]
    got = one_column(spark, dois, text.doi_normal_form)
    assert got == ["10.1000/abc", "10.1000/abc", "10.1000/abc", None, None, None]


def test_first_year(spark):
    dates = ["2019-05-01", "May 1999", "12345 and 2001", "circa 20", None, "1850/1851"]
    assert one_column(spark, dates, text.first_year) == [2019, 1999, 2001, None, None, 1850]


def test_sort_utf16_puts_astral_before_high_bmp(spark):
    df = spark.createDataFrame([(["～", "\U0001f600", "b", "a", "a"],)], "v array<string>")
    assert df.select(text.sort_utf16(F.col("v"))).first()[0] == ["a", "a", "b", "\U0001f600", "～"]
