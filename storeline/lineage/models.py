"""Column lineage for transformation models, whose compiled SQL is parsed as a view definition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.catalog import aspects
from storeline.functions import urns
from storeline.functions.text import compact_array
from storeline.lineage.views import WAREHOUSE, warehouse_columns
from storeline.operators.keyed import first_per_key


def model_statements(compiled_df: DataFrame) -> DataFrame:
    """Convert compiled models to view definitions, keeping the lowest ``node_id`` per dataset."""
    models_df = first_per_key(compiled_df, ["model_schema", "model_name"], "node_id")
    return models_df.selectExpr(
        "model_schema AS view_schema",
        "model_name AS view_name",
        "'CREATE VIEW model AS ' || compiled_sql AS ddl",
    )


def known_columns(db_objects: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return each warehouse table's columns, preferring warehouse metadata over the catalog."""
    urn = F.col("entity_urn")
    catalog_df = (
        aspects.get_latest_aspect(proposals, aspects.SCHEMA)
        .filter(urns.dataset_platform(urn) == WAREHOUSE)
        .withColumn("path", F.split(urns.dataset_name(urn), r"\.", 2))
        .withColumn("names", F.array_distinct(compact_array("fields.name")))
        .selectExpr(
            "path[0] AS schema", "get(path, 1) AS table", "names", "2 AS choice"
        )
    )
    warehouse_df = warehouse_columns(db_objects).selectExpr("*", "1 AS choice")
    return first_per_key(
        warehouse_df.unionByName(catalog_df), ["schema", "table"], "choice"
    ).drop("choice")
