"""Explicit schemas and readers for the landed API responses.

A *pull* is one fetch of one library's changes. Every landed page carries the
envelope ``user_or_group_prefix``, ``pull_id`` and ``library_version`` (the
version header of the response); ``pull_marks`` lands last and marks the pull
complete. Every table is read with a fixed schema, never an inferred one:
JSON property names are case-sensitive (``DOI``) and a property that a page
lacks must read as null rather than change the schema.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions.aliases import ALIAS_FIELDS, CANONICAL_FIELDS

S = T.StringType()
L = T.LongType()

ENVELOPE = [
    T.StructField("user_or_group_prefix", S),
    T.StructField("pull_id", L),
    T.StructField("library_version", S),
]

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("userID", L),
        T.StructField("username", S),
        T.StructField(
            "access",
            T.StructType(
                [
                    T.StructField(
                        "user",
                        T.StructType([T.StructField(n, T.BooleanType()) for n in ("library", "files", "notes", "write")]),
                    ),
                    T.StructField(
                        "groups",
                        T.StructType(
                            [
                                T.StructField(
                                    "all",
                                    T.StructType([T.StructField(n, T.BooleanType()) for n in ("library", "write")]),
                                )
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

GROUP_SCHEMA = T.StructType(
    [
        T.StructField("id", L),
        T.StructField("version", L),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("name", S),
                    T.StructField("type", S),
                    T.StructField("description", S),
                    T.StructField("owner", L),
                ]
            ),
        ),
    ]
)

FIELD_LIST_SCHEMA = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("field", S)])

PULL_MARKS_SCHEMA = T.StructType(ENVELOPE + [T.StructField("landed_at", T.TimestampNTZType())])

VERSION_MAPS_SCHEMA = T.StructType(ENVELOPE + [T.StructField("versions", T.MapType(S, L))])

DELETION_LOGS_SCHEMA = T.StructType(ENVELOPE + [T.StructField("deleted", S)])

DELETED_PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(n, T.ArrayType(S)) for n in ("collections", "searches", "items", "tags", "settings")]
)

COLLECTION_RECORDS_SCHEMA = T.StructType(
    ENVELOPE
    + [
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("key", S),
                    T.StructField("version", L),
                    T.StructField("name", S),
                    T.StructField("parentCollection", S),
                ]
            ),
        )
    ]
)

CREATOR = T.StructType([T.StructField(n, S) for n in ("creatorType", "name", "lastName", "firstName")])
TAG = T.StructType([T.StructField("tag", S), T.StructField("type", T.IntegerType())])

# Item properties read outside the catalogue: identity, child fields and the
# inputs of identifier extraction.
ITEM_CORE_FIELDS = [
    T.StructField("key", S),
    T.StructField("version", L),
    T.StructField("itemType", S),
    T.StructField("deleted", S),
    T.StructField("parentItem", S),
    T.StructField("note", S),
    T.StructField("filename", S),
    T.StructField("linkMode", S),
    T.StructField("contentType", S),
    T.StructField("dateModified", S),
    T.StructField("creators", T.ArrayType(CREATOR)),
    T.StructField("tags", T.ArrayType(TAG)),
    T.StructField("collections", T.ArrayType(S)),
]

# Text properties the normaliser needs whatever the catalogue says.
REQUIRED_TEXT_FIELDS = ["title", "abstractNote", "url", "DOI", "extra"]


def item_body_schema(catalogue_fields: list[str] | None = None) -> T.StructType:
    """The item body schema: core properties, then one string per text field.

    Text fields are the catalogue's fields (when given), every canonical field
    and alias of the alias table, and the properties the normaliser always
    reads. Names are case-sensitive.
    """
    seen = {f.name for f in ITEM_CORE_FIELDS}
    text: list[str] = []
    for name in list(catalogue_fields or []) + REQUIRED_TEXT_FIELDS + CANONICAL_FIELDS + ALIAS_FIELDS:
        if name not in seen:
            seen.add(name)
            text.append(name)
    return T.StructType(ITEM_CORE_FIELDS + [T.StructField(n, S) for n in text])


def item_records_schema(catalogue_fields: list[str] | None = None) -> T.StructType:
    return T.StructType(ENVELOPE + [T.StructField("data", item_body_schema(catalogue_fields))])


@dataclass
class Landed:
    """The landed tables of one source folder, each read with its schema."""

    api_account: DataFrame
    group_list: DataFrame
    field_list: DataFrame
    pull_marks: DataFrame
    version_maps: DataFrame
    deletion_logs: DataFrame
    collection_records: DataFrame
    item_records: DataFrame

    def with_marks(self, marks: DataFrame) -> Landed:
        """The same pages with another set of completion marks."""
        return replace(self, pull_marks=marks)

    def of_pulls(self, pulls: DataFrame, most: int = 1000) -> Landed:
        """Marks and pages of ``pulls`` only, wherever that can be told from the scan.

        Up to ``most`` ids go into the scans as literals, and the range of ids if there are more, so
        Parquet skips files and row groups without them. Other pulls within the range stay.
        """
        found = pulls.agg(F.min("pull_id").alias("low"), F.max("pull_id").alias("high")).first()
        ids = [row.pull_id for row in pulls.select("pull_id").distinct().limit(most + 1).collect()]
        wanted = F.col("pull_id").isin(ids) if len(ids) <= most else F.col("pull_id").between(found.low, found.high)
        paged = ("pull_marks", "version_maps", "deletion_logs", "collection_records", "item_records")
        return replace(self, **{name: getattr(self, name).where(wanted) for name in paged})


# Formats landed tables may be written in; the file or folder is ``<table>.<format>``.
FORMATS = ("parquet", "json")
# Time format that keeps microseconds when landed tables are written as JSON.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def table_glob(root: str, name: str) -> str:
    """A path pattern naming exactly one table, usable as a file-stream source.

    A file stream needs a folder or a pattern; a brace pattern matches the
    table whether it is one Parquet file or a folder of files.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """One landed table read with its explicit schema, never an inferred one.

    ``fmt`` is ``parquet`` or ``json`` (JSON lines: one response record per
    line, as a landing job writes them). JSON property names are matched
    case-sensitively, so ``DOI`` is not ``doi``. Times must be landed as
    ISO-8601 text with all six fraction digits (Spark's JSON writer keeps
    three unless told ``timestampNTZFormat``, see ``JSON_TIME_FORMAT``).
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown landed format {fmt!r}: use one of {FORMATS}")
    reader = spark.read.schema(schema)
    path = table_path(root, name, fmt)
    return reader.parquet(path) if fmt == "parquet" else reader.json(path)


def read_field_list(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, root, "field_list", FIELD_LIST_SCHEMA, fmt)


def records_to_rows(df: DataFrame, column: str, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Rows out of a column of JSON text holding an array of records.

    For responses landed as raw text: each element becomes one row with the
    fields of ``schema``; a missing property is null and an unknown one is
    ignored. ``keep`` columns of the source row are carried along.
    """
    parsed = F.from_json(F.col(column), T.ArrayType(schema))
    return df.select(*(keep or []), F.inline(parsed))


def read_landed(
    spark: SparkSession, root: str, catalogue_fields: list[str] | None = None, fmt: str = "parquet"
) -> Landed:
    """Read every landed table under ``root`` with its explicit schema.

    ``catalogue_fields`` widens the item body schema with extra catalogue
    fields; when omitted it is read from ``field_list`` (a table of one row
    per catalogue field, so bounded by the catalogue's size). ``fmt`` is the
    format the tables were landed in.
    """
    field_list = read_field_list(spark, root, fmt)
    if catalogue_fields is None:
        catalogue_fields = [r["field"] for r in field_list.orderBy("pos").select("field").collect()]
    return Landed(
        api_account=read_table(spark, root, "api_account", ACCOUNT_SCHEMA, fmt),
        group_list=read_table(spark, root, "group_list", GROUP_SCHEMA, fmt),
        field_list=field_list,
        pull_marks=read_table(spark, root, "pull_marks", PULL_MARKS_SCHEMA, fmt),
        version_maps=read_table(spark, root, "version_maps", VERSION_MAPS_SCHEMA, fmt),
        deletion_logs=read_table(spark, root, "deletion_logs", DELETION_LOGS_SCHEMA, fmt),
        collection_records=read_table(spark, root, "collection_records", COLLECTION_RECORDS_SCHEMA, fmt),
        item_records=read_table(spark, root, "item_records", item_records_schema(catalogue_fields), fmt),
    )
