"""Federated reads of marketing campaigns, queried at the source rather than through CDC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storeline.settings import CAMPAIGNS_TABLE_KEY, CAMPAIGNS_URL_KEY, setting
from storeline.sources.files import read_input
from storeline.sources.schemas import SCHEMAS


def read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current campaigns over JDBC if configured, otherwise from ``data_dir``."""
    url = setting(spark, CAMPAIGNS_URL_KEY)
    if url is None:
        return read_input(spark, data_dir, "campaigns")
    jdbc_df = spark.read.jdbc(
        url, setting(spark, CAMPAIGNS_TABLE_KEY) or "marketing.campaigns"
    )
    schema = StructType.fromDDL(SCHEMAS["campaigns"])
    return jdbc_df.select(
        [jdbc_df[field.name].cast(field.dataType) for field in schema]
    )


def campaigns_sql(spark: SparkSession, data_dir: str) -> str:
    """Return a SQL table reference for campaigns. Views over it relist the files on each query."""
    if setting(spark, CAMPAIGNS_URL_KEY) is None:
        return f"parquet.`{data_dir.replace('`', '``')}/campaigns.parquet`"
    read_campaigns(spark, data_dir).createOrReplaceTempView("remote_campaigns")
    return "remote_campaigns"
