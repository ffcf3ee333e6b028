"""Validate crawled API responses and parse the accepted ones into typed DataFrames.

Requests may have been retried. Only the latest response to each request is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.documents import (
    IS_VALID_JSON,
    get_json_field,
    with_columns_evaluated_once,
    with_parsed_json,
)
from storeline.functions.text import compact_array
from storeline.operators.keyed import first_per_key, last_per_key
from storeline.session import materialize

REQUEST_KEYS = ("crawl_no", "project_uuid", "endpoint", "object_key")

_DETAIL_FIELDS = """name: string, description: string, spaceUuid: string, updatedAt: string,
    updatedByUser: struct<userUuid: string, firstName: string, lastName: string, email: string>"""
_DEFINITIONS_SCHEMA = "map<string, struct<name: string, sql: string>>"
_LISTING_SCHEMA = """array<struct<
    uuid: string, name: string, spaceUuid: string, spaceName: string, slug: string,
    chartKind: string, chartType: string>>"""

# Result schema for each endpoint. Extra fields are ignored and missing fields are null.
RESULT_SCHEMAS = {
    "project": """struct<organizationUuid: string, name: string, type: string,
        warehouseConnection: struct<type: string>>""",
    "spaces": _LISTING_SCHEMA,
    "charts": _LISTING_SCHEMA,
    "dashboards": _LISTING_SCHEMA,
    "chart": f"""struct<{_DETAIL_FIELDS}, chartKind: string, chartType: string, tableName: string,
        spaceName: string, slug: string, metricQuery: struct<
            exploreName: string, dimensions: array<string>, metrics: array<string>>>""",
    "dashboard": f"""struct<{_DETAIL_FIELDS},
        tiles: array<struct<type: string, properties: struct<savedChartUuid: string>>>>""",
    "explore": f"""struct<tables: map<string,
        struct<schema: string, dimensions: {_DEFINITIONS_SCHEMA}, metrics: {_DEFINITIONS_SCHEMA}>>>""",
}


def get_latest_crawl_numbers(responses: DataFrame, limit: int) -> list[int]:
    """Return up to ``limit`` crawl numbers, most recent first."""
    crawl_numbers = (
        responses.select("crawl_no").distinct().orderBy(F.desc("crawl_no")).limit(limit)
    )
    return [row.crawl_no for row in crawl_numbers.collect()]


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add a ``verdict`` column and replace the body of ``ok`` responses with parsed ``results``."""
    verdict_sql = f"""CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status = 401 THEN 'unauthorized'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN NOT {IS_VALID_JSON} THEN 'not_json'
        WHEN {get_json_field(".status", "string")} = 'ok' THEN 'ok'
        ELSE 'not_ok'
    END"""
    return (
        with_parsed_json(responses, "body")
        .withColumn("verdict", F.expr(verdict_sql))
        .selectExpr(
            "* EXCEPT (body, document)",
            "IF(verdict = 'ok', NULL, body) AS body",
            f"IF(verdict = 'ok', {get_json_field('.results')}, NULL) AS results",
        )
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response per request with its verdict, attempt count and result count."""
    value_columns = [name for name in responses.columns if name not in REQUEST_KEYS]
    latest_responses = responses.groupBy(*REQUEST_KEYS).agg(
        F.count("*").alias("attempts"),
        F.max_by(F.struct(*value_columns), "response_id").alias("last"),
    )
    result_count = F.expr("""CASE
            WHEN verdict != 'ok' THEN NULL
            WHEN results IS NULL OR is_variant_null(results) THEN 0
            ELSE coalesce(array_size(try_cast(results AS array<boolean>)), 1)
        END""")
    classified_responses = classify_responses(
        latest_responses.select(*REQUEST_KEYS, "attempts", "last.*")
    )
    return classified_responses.withColumn("result_count", result_count).drop("results")


def get_rejected_responses(classified_responses: DataFrame) -> DataFrame:
    """Return the raw responses that failed validation, with their verdict."""
    raw_columns = ["response_id", *REQUEST_KEYS, "fetched_at", "http_status", "body"]
    return classified_responses.filter("verdict != 'ok'").select(
        *raw_columns, "verdict"
    )


class Crawl:
    """A single crawl. ``answers`` holds the latest response to each request, with its verdict."""

    def __init__(self, classified_responses: DataFrame):
        self.answers = classified_responses

    @classmethod
    def numbered(cls, responses: DataFrame, crawl_no: int | None) -> "Crawl":
        crawl_responses = responses.filter(F.col("crawl_no") == F.lit(crawl_no))
        return cls(
            classify_responses(
                last_per_key(crawl_responses, REQUEST_KEYS, "response_id")
            )
        )

    @classmethod
    def newest(cls, responses: DataFrame) -> "Crawl":
        """Return the latest crawl. Its number is collected first so scans can skip other crawls."""
        return cls.numbered(responses, responses.agg(F.max("crawl_no")).first()[0])

    def parsed_once(self) -> "Crawl":
        """Return a checkpointed copy of this crawl, for jobs that read it repeatedly."""
        return Crawl(materialize(self.answers))

    def accepted(self, endpoint: str) -> DataFrame:
        """Return an endpoint's accepted responses.

        The columns are ``project_uuid``, ``object_key`` and typed ``results``.
        """
        responses = self.answers.filter(f"endpoint = '{endpoint}' AND verdict = 'ok'")
        typed_responses = with_columns_evaluated_once(
            responses, typed=f"try_cast(results AS {RESULT_SCHEMAS[endpoint]})"
        )
        return typed_responses.selectExpr(
            "project_uuid", "object_key", "typed AS results"
        )

    def listed(self, endpoint: str) -> DataFrame:
        """Explode a list endpoint's results, keeping the first entry per project and UUID."""
        listings = self.accepted(endpoint)
        exploded = listings.select(
            "project_uuid", F.posexplode(compact_array("results", "uuid"))
        )
        entries = exploded.select("project_uuid", "pos", "col.*")
        return first_per_key(entries, ["project_uuid", "uuid"], "pos").drop("pos")
