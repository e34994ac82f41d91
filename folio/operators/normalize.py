"""Raw item bodies to rows of the stored item schema.

Every step is a column expression over one body, so the whole normaliser is a
single shuffle-free projection. Inputs are DataFrames with the landed envelope
and the body struct ``data`` (see ``folio.sources.landed``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.aliases import FIELD_ALIASES
from folio.functions.text import (
    empty_to_null,
    is_child_type,
    labelled_id,
    resolved_url,
    snake_case_name,
    sort_utf16,
    truthy_text,
    url_source,
)
from folio.session import cut
from folio.sources.catalog import FieldCatalog

# Catalogue columns that notes and attachments reuse for their own properties.
CHILD_REUSE = {
    "place": "filename",
    "archiveLocation": "linkMode",
    "abstractNote": "note",
    "type": "contentType",
}

STORED_CORE = [
    "user_or_group_prefix",
    "key",
    "parent_item",
    "deleted",
    "item_type",
    "creators",
    "collections",
    "tags",
    "automatic_tags",
]


def d(name: str) -> Column:
    """A property of the item body."""
    return F.col("data").getField(name)


def regular() -> Column:
    return ~is_child_type(d("itemType"))


def keyed_bodies(item_records: DataFrame) -> DataFrame:
    """Landed item rows that carry a key.

    Repeated rows are kept here; reports over single bodies drop identical
    output rows once projected (one shuffle of the narrow result), and the
    sync picks one body per pull and key, taking the library from the pull.
    """
    return item_records.where(d("key").isNotNull())


def sent_bodies(item_records: DataFrame, wanted: DataFrame, columns: list[Column]) -> DataFrame:
    """``wanted``, unique by ``(pull_id, key)``, with ``columns`` of the body that each pull sent for the key; without any, a row drops out.

    Bodies are wide and many, so they are never sorted: they stream past hash tables of the wanted keys, however many
    these are. Only bodies that a pull sent more than once, which are few, are sorted to keep one copy. The columns are
    made before the bodies are shuffled: both joins then read the same rows, and Spark shuffles these once.
    """
    at, wanted = ["pull_id", "key"], cut(wanted)
    bodies = keyed_bodies(item_records).join(F.broadcast(wanted.select("pull_id").distinct()), "pull_id", "left_semi")
    bodies = bodies.select("pull_id", F.col("data.key").alias("key"), *columns)
    repeated = cut(wanted.join(bodies.groupBy(at).count().where("count > 1"), at, "left_semi"))
    repeated = repeated.hint("shuffle_hash")
    once = bodies.join(wanted.join(repeated, at, "left_anti").hint("shuffle_hash"), at)
    return once.unionByName(bodies.join(repeated, at).dropDuplicates(at))


def core_columns() -> dict[str, Column]:
    return {
        "key": d("key"),
        "user_or_group_prefix": F.col("user_or_group_prefix"),
        "item_type": d("itemType"),
        "deleted": truthy_text(d("deleted")),
        "collections": F.coalesce(d("collections"), F.array().cast("array<string>")),
    }


def split_tags() -> dict[str, Column]:
    """Manual tags (type not 1, including untyped) and automatic tags (type 1)."""
    tags = F.coalesce(d("tags"), F.array().cast("array<struct<tag:string,type:int>>"))
    auto = F.filter(tags, lambda t: t["type"].eqNullSafe(1))
    manual = F.filter(tags, lambda t: ~t["type"].eqNullSafe(1))
    return {
        "tags": sort_utf16(F.transform(manual, lambda t: t["tag"])),
        "automatic_tags": sort_utf16(F.transform(auto, lambda t: t["tag"])),
    }


def format_creators() -> Column:
    """Per creator its non-empty name parts joined by ', '; null on children."""
    people = F.transform(
        F.coalesce(d("creators"), F.array().cast("array<struct<creatorType:string,name:string,lastName:string,firstName:string>>")),
        lambda c: F.concat_ws(", ", empty_to_null(c["name"]), empty_to_null(c["lastName"]), empty_to_null(c["firstName"])),
    )
    return F.when(regular(), people)


def parent_item() -> Column:
    return F.when(~regular(), empty_to_null(d("parentItem")))


def projected(field: str) -> Column:
    return empty_to_null(d(field))


def aliased(field: str) -> Column:
    """First non-empty of the field's aliases (highest precedence first), then itself."""
    return F.coalesce(*[projected(a) for a in FIELD_ALIASES[field]], projected(field))


def identifiers() -> dict[str, Column]:
    return {"pmid": labelled_id(d("extra"), "PMID"), "pmcid": labelled_id(d("extra"), "PMCID")}


def catalogue_value(field: str) -> Column:
    """A catalogue column before url resolution, with alias and child rules."""
    value = projected(field)
    if field in FIELD_ALIASES:
        value = F.when(regular(), aliased(field)).otherwise(value)
    if field in CHILD_REUSE:
        value = F.when(regular(), value).otherwise(projected(CHILD_REUSE[field]))
    return value


def url_value() -> Column:
    ids = identifiers()
    return resolved_url(projected("url"), ids["pmcid"], d("DOI"), ids["pmid"])


def url_origin() -> Column:
    ids = identifiers()
    return url_source(projected("url"), ids["pmcid"], d("DOI"), ids["pmid"])


def catalogue_columns(catalog: FieldCatalog) -> list[Column]:
    cols = []
    for field, column in catalog.pairs:
        value = url_value() if field == "url" else catalogue_value(field)
        cols.append(value.alias(column))
    return cols


def stored_columns(catalog: FieldCatalog) -> list[Column]:
    """The stored item columns of one body, in stored order."""
    core = core_columns()
    return [core["user_or_group_prefix"], core["key"].alias("key"), *body_columns(catalog)]


def body_columns(catalog: FieldCatalog) -> list[Column]:
    """The stored item columns that follow library and key, all made of the body alone."""
    core = core_columns()
    tags = split_tags()
    return [
        parent_item().alias("parent_item"),
        core["deleted"].alias("deleted"),
        core["item_type"].alias("item_type"),
        format_creators().alias("creators"),
        core["collections"].alias("collections"),
        tags["tags"].alias("tags"),
        tags["automatic_tags"].alias("automatic_tags"),
    ] + catalogue_columns(catalog)


def normalize_items(bodies: DataFrame, catalog: FieldCatalog) -> DataFrame:
    """``pull_id`` plus the stored item columns, one row per input body."""
    return bodies.select(F.col("pull_id"), *stored_columns(catalog))


def stored_schema_columns(catalog: FieldCatalog) -> list[str]:
    return STORED_CORE + list(catalog.columns)


# Component projections, each keyed by (pull_id, key).


def core_columns_of(bodies: DataFrame) -> DataFrame:
    c = core_columns()
    return bodies.select(
        "pull_id",
        c["key"].alias("key"),
        "user_or_group_prefix",
        c["item_type"].alias("item_type"),
        c["deleted"].alias("deleted"),
        c["collections"].alias("collections"),
    )


def split_tags_of(bodies: DataFrame) -> DataFrame:
    t = split_tags()
    return bodies.select("pull_id", d("key").alias("key"), t["tags"].alias("tags"), t["automatic_tags"].alias("automatic_tags"))


def format_creators_of(bodies: DataFrame) -> DataFrame:
    return bodies.select("pull_id", d("key").alias("key"), format_creators().alias("creators"))


def project_fields_of(bodies: DataFrame, catalog: FieldCatalog) -> DataFrame:
    return bodies.select("pull_id", d("key").alias("key"), *[projected(f).alias(c) for f, c in catalog.pairs])


def resolve_aliases_of(bodies: DataFrame) -> DataFrame:
    return bodies.where(regular()).select(
        "pull_id", d("key").alias("key"), *[aliased(f).alias(snake_case_name(f)) for f in FIELD_ALIASES]
    )


def project_children_of(bodies: DataFrame) -> DataFrame:
    return bodies.where(~regular()).select(
        "pull_id",
        d("key").alias("key"),
        d("itemType").alias("item_type"),
        parent_item().alias("parent_item"),
        projected("filename").alias("place"),
        projected("linkMode").alias("archive_location"),
        projected("note").alias("abstract_note"),
        projected("contentType").alias("type"),
        projected("title").alias("title"),
        projected("url").alias("url"),
    )


def extract_identifiers_of(bodies: DataFrame) -> DataFrame:
    ids = identifiers()
    return bodies.select("pull_id", d("key").alias("key"), ids["pmid"].alias("pmid"), ids["pmcid"].alias("pmcid"))


def resolve_url_of(bodies: DataFrame) -> DataFrame:
    return bodies.select("pull_id", d("key").alias("key"), url_value().alias("url"))
