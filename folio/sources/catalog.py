"""The two catalogues a sync starts from: readable libraries and item fields."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.aliases import ALIAS_TO_CANONICAL, STORED_FIELD_ORDER
from folio.functions.text import snake_case

USER_LIBRARY_NAME = "My Library"


def library_catalog(api_account: DataFrame, group_list: DataFrame) -> DataFrame:
    """Libraries the key can read: ``(user_or_group_prefix, name)``.

    The user's own library ``/users/<userID>`` is named ``My Library`` and
    listed only when ``access.user.library`` is true; each group is
    ``/groups/<id>`` with its ``data.name`` kept exactly (it may be null).
    Repeated group rows are copies, so one row per id is kept.
    """
    users = api_account.where(F.coalesce(F.col("access.user.library"), F.lit(False))).select(
        F.concat(F.lit("/users/"), F.col("userID").cast("string")).alias("user_or_group_prefix"),
        F.lit(USER_LIBRARY_NAME).alias("name"),
    )
    groups = (
        group_list.select("id", F.col("data.name").alias("name"))
        .where(F.col("id").isNotNull())
        .dropDuplicates(["id"])
        .select(F.concat(F.lit("/groups/"), F.col("id").cast("string")).alias("user_or_group_prefix"), "name")
    )
    return users.unionByName(groups)


def snake_case_columns(field_list: DataFrame) -> DataFrame:
    """``(pos, field, column)``: each catalogue field with its column name."""
    return field_list.select("pos", "field", snake_case("field").alias("column"))


def field_catalog(field_list: DataFrame) -> DataFrame:
    """Ordered distinct canonical fields: ``(field, column, pos)``.

    Each catalogue field maps to its canonical field through the alias table;
    ``pos`` is the smallest position among the fields mapping to it.
    """
    spark = field_list.sparkSession
    aliases = spark.createDataFrame(list(ALIAS_TO_CANONICAL.items()), "alias string, canonical string")
    return (
        field_list.join(F.broadcast(aliases), field_list["field"] == aliases["alias"], "left")
        .select(F.coalesce("canonical", "field").alias("field"), "pos")
        .groupBy("field")
        .agg(F.min("pos").alias("pos"))
        .select("field", snake_case("field").alias("column"), "pos")
    )


@dataclass(frozen=True)
class FieldCatalog:
    """The canonical catalogue fields on the driver, in stored column order.

    The catalogue has one row per item field (tens of rows), so collecting it
    to build the stored schema is bounded.
    """

    fields: tuple[str, ...]
    columns: tuple[str, ...]

    @property
    def pairs(self) -> list[tuple[str, str]]:
        return list(zip(self.fields, self.columns))

    @staticmethod
    def from_rows(rows: list[tuple[str, str, int]]) -> FieldCatalog:
        order = {f: i for i, f in enumerate(STORED_FIELD_ORDER)}
        ranked = sorted(rows, key=lambda r: (order.get(r[0], len(order)), r[2]))
        return FieldCatalog(tuple(r[0] for r in ranked), tuple(r[1] for r in ranked))

    @staticmethod
    def collect(field_list: DataFrame) -> FieldCatalog:
        rows = [(r["field"], r["column"], r["pos"]) for r in field_catalog(field_list).collect()]
        return FieldCatalog.from_rows(rows)
