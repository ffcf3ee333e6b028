"""Deployment settings, read from the Spark session (``--conf name=value``)."""

from pyspark.sql import SparkSession

# Directory for checkpoints and the output of ad-hoc runs. Must be accessible to all executors.
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Directory maintained by ``current_state_upsert``. If set, reports read it instead of change logs.
STATE_DIR_KEY = "spark.storeline.state.dir"
# If set, streaming jobs consume from these brokers instead of watching Parquet directories.
KAFKA_SERVERS_KEY = "spark.storeline.kafka.servers"
# If set, campaigns are read from the marketing database at query time.
CAMPAIGNS_URL_KEY = "spark.storeline.campaigns.url"
CAMPAIGNS_TABLE_KEY = "spark.storeline.campaigns.table"
# Secret key used to mask personal data (PII).
MASKING_SECRET_KEY = "spark.storeline.masking.secret"


def setting(spark: SparkSession, key: str) -> str | None:
    """Return the value of a setting, or None if it is unset or empty."""
    return spark.conf.get(key, None) or None
