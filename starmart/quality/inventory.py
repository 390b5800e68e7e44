"""Inventory of catalog tables and views, as seen by any SQL client."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.text import sql_string
from starmart.operators.frames import union_all
from starmart.sources.catalog import CatalogSchema


def describe_catalog_objects(
    spark: SparkSession, objects: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return ``relation, object_type, row_count, newest_loaded_at`` for each (schema, name) pair.

    ``newest_loaded_at`` is null for objects without a ``loaded_at`` column.
    """

    def describe_object(schema: str, name: str) -> DataFrame:
        qualified_name = CatalogSchema(spark, schema).qualified(name)
        object_type = (
            "view"
            if spark.catalog.getTable(qualified_name).tableType == "VIEW"
            else "table"
        )
        df = spark.sql(f"SELECT * FROM {qualified_name}")
        loaded_at = "loaded_at" if "loaded_at" in df.columns else "timestamp(NULL)"
        return df.selectExpr(
            f"{sql_string(name)} AS relation",
            f"'{object_type}' AS object_type",
            "count(*) AS row_count",
            f"max({loaded_at}) AS newest_loaded_at",
        )

    return union_all(describe_object(*entry) for entry in objects)
