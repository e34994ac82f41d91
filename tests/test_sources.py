"""Landed tables read back exactly after a round trip through JSON lines."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import types as T

from folio.sources.landed import JSON_TIME_FORMAT, read_landed, read_table, records_to_rows

from .helpers import bag

TABLES = [
    "api_account",
    "group_list",
    "field_list",
    "pull_marks",
    "version_maps",
    "deletion_logs",
    "collection_records",
    "item_records",
]


@pytest.fixture(scope="module")
def json_copy(spark, odd_dir):
    """The odd tables re-landed as JSON lines in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="folio-json-landing-")
    parquet = read_landed(spark, odd_dir)
    for name in TABLES:
        getattr(parquet, name).write.option("timestampNTZFormat", JSON_TIME_FORMAT).json(f"{folder}/{name}.json")
    return folder


def test_json_landing_reads_the_same_rows(spark, odd_dir, json_copy):
    parquet = read_landed(spark, odd_dir)
    from_json = read_landed(spark, json_copy, fmt="json")
    for name in TABLES:
        a, b = getattr(parquet, name), getattr(from_json, name)
        assert a.schema == b.schema, name
        assert bag(a.collect()) == bag(b.collect()), name


def test_unknown_format_is_rejected(spark, odd_dir):
    with pytest.raises(ValueError):
        read_table(spark, odd_dir, "pull_marks", T.StructType([]), "csv")


def test_records_to_rows(spark):
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("DOI", T.StringType())])
    pages = spark.createDataFrame(
        [
            (1, '[{"key": "AAAA2222", "DOI": "10.1/x", "extra": 1}, {"key": "BBBB3333"}]'),
            (2, "[]"),
            (3, '[{"doi": "lower-case name is another property"}]'),
            (4, None),
        ],
        "page long, body string",
    )
    got = sorted((tuple(r) for r in records_to_rows(pages, "body", schema, ["page"]).collect()), key=str)
    assert got == [(1, "AAAA2222", "10.1/x"), (1, "BBBB3333", None), (3, None, None)]


def test_materialize_and_arrays_as_json(spark, tmp_path):
    from folio.sinks.publish import arrays_as_json, materialize

    view = spark.createDataFrame([("a", ["x", "y"]), ("b", None)], "k string, tags array<string>")
    back = materialize(view, str(tmp_path / "view"))
    assert bag(back.collect()) == bag(view.collect())
    again = materialize(view.where("k = 'a'"), str(tmp_path / "view"))
    assert again.count() == 1
    text = arrays_as_json(view).orderBy("k").collect()
    assert [tuple(r) for r in text] == [("a", '["x","y"]'), ("b", None)]
