"""Publishing views: to Parquet folders, or to tables of a relational database.

Views are recomputed in full and replace their earlier copies. Each write goes
to the given target directly; readers of an earlier copy must not be reading
the same path while it is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.session import write_table


def materialize(view: DataFrame, path: str) -> DataFrame:
    """Write ``view`` to ``path`` as Parquet, replacing any earlier copy, and read it back."""
    write_table(view, path, "overwrite")
    return view.sparkSession.read.parquet(path)


def arrays_as_json(view: DataFrame) -> DataFrame:
    """Array and struct columns as JSON text, for databases without array types."""
    cols = [
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)) else F.col(f.name)
        for f in view.schema.fields
    ]
    return view.select(cols)


def publish_jdbc(
    view: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    arrays_to_json: bool = False,
    batch_size: int = 10000,
) -> None:
    """Replace ``table`` in the database at ``url`` with the rows of ``view``.

    Every partition writes its own rows over its own connection, so the
    database, not the Spark driver, receives the data. Set ``arrays_to_json``
    for databases that have no array columns. The JDBC driver for ``url``
    must be on the classpath.
    """
    out = arrays_as_json(view) if arrays_to_json else view
    out.write.mode("overwrite").option("batchsize", str(batch_size)).jdbc(url, table, properties=properties or {})
