"""Render the templated SQL of dbt models using only the manifest.

The dbt compiler requires a live warehouse connection. Lineage only needs table names, which the
manifest provides: each ``source(...)`` or ``ref(...)`` call resolves to the dataset of the
referenced dependency. Each template is tokenized, its calls are joined to the dependencies, and
the rendered tokens are concatenated in order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.catalog.models import node_schema
from storeline.operators.joins import lookup, skew_join
from storeline.operators.keyed import first_per_key

# Matches a Jinja expression, statement or comment (possibly unterminated), or plain text.
_TOKEN_PATTERN = r"(?s)\{\{.*?(?:\}\}|\z)|\{%.*?(?:%\}|\z)|\{#.*?(?:#\}|\z)|\{?[^{]*"
_TEMPLATE_START_PATTERN = r"\A\{[{%#]"
# Tokens that produce no output: config calls and comments.
_NO_OUTPUT_PATTERN = r"(?s)\A(?:\{\{\s*config\([^)]*\)\s*\}\}|\{#.*#\})\z"
# Captures a call's function, source name (``source`` calls only) and referenced table or model.
_CALL_PATTERN = (
    r"""\A\{\{\s*(?=(source|ref))(?:source\(\s*['"]([^'"]+)['"]\s*,|ref\()"""
    r"""\s*['"]([^'"]+)['"]\s*\)\s*\}\}\z"""
)
_CALL_GROUPS = ("function", "qualifier", "called")


def compile_models(nodes: DataFrame) -> DataFrame:
    """Return one row per model that has code, with its schema, name and ``compiled_sql``.

    A call that matches no declared dependency uses a fallback schema: the source name for
    ``source``, or the calling model's schema for ``ref``. Its table is listed in ``undeclared``.
    Unsupported template code is listed in ``unresolved`` and makes the SQL null, since it might
    reference a table.
    """
    token = F.col("piece")
    call_columns = {
        group: F.regexp_extract(token, _CALL_PATTERN, n)
        for n, group in enumerate(_CALL_GROUPS, 1)
    }
    tokens_df = (
        nodes.filter("resource_type = 'model' AND raw_code != ''")
        .select(
            "node_id",
            node_schema().alias("model_schema"),
            F.col("name").alias("model_name"),
            F.posexplode(
                F.regexp_extract_all("raw_code", F.lit(_TOKEN_PATTERN), 0)
            ).alias("at", "piece"),
        )
        .withColumns(call_columns)
    )
    schema = F.expr("IF(function = 'source', qualifier, model_schema)")
    fallback_table = F.when(
        F.expr("function != '' AND declared IS NULL"),
        _qualified_table_name(schema, F.col("called")),
    )
    literal_text = F.when(token.rlike(_NO_OUTPUT_PATTERN), "").when(
        ~token.rlike(_TEMPLATE_START_PATTERN), token
    )
    rendered_df = (
        lookup(tokens_df, _get_dependency_refs(nodes), "node_id", *_CALL_GROUPS)
        .withColumn("guess", fallback_table)
        .withColumn("text", F.coalesce("declared", "guess", literal_text))
    )
    compiled_sql = F.expr(
        "IF(count(text) = count(*), listagg(text) WITHIN GROUP (ORDER BY at), NULL)"
    )
    return rendered_df.groupBy("node_id", "model_schema", "model_name").agg(
        F.btrim(compiled_sql, F.lit(" \t\r\n")).alias("compiled_sql"),
        F.expr("sort_array(collect_set(guess)) AS undeclared"),
        F.expr(
            "sort_array(collect_set(piece) FILTER (WHERE text IS NULL)) AS unresolved"
        ),
    )


def _get_dependency_refs(nodes: DataFrame) -> DataFrame:
    """Build a per-node lookup from ``source`` and ``ref`` calls to their ``declared`` tables."""
    targets = nodes.select(
        F.col("node_id").alias("needed"),
        F.expr("IF(resource_type = 'source', 'source', 'ref') AS function"),
        F.expr(
            "IF(resource_type = 'source', split_part(node_id, '.', -2), '') AS qualifier"
        ),
        F.col("name").alias("called"),
        _qualified_table_name(node_schema(), F.col("name")).alias("declared"),
    )
    dependencies = nodes.select("node_id", F.explode("depends_on").alias("needed"))
    calls = skew_join(dependencies, targets, ["needed"])
    return first_per_key(calls, ["node_id", *_CALL_GROUPS], "needed").drop("needed")


def _qualified_table_name(schema: Column, name: Column) -> Column:
    def quote_if_needed(identifier: Column) -> Column:
        quoted = F.concat(
            F.lit("`"), F.regexp_replace(identifier, "`", "``"), F.lit("`")
        )
        return F.when(identifier.rlike(r"\A[A-Za-z_]\w*\z"), identifier).otherwise(
            quoted
        )

    return F.concat(quote_if_needed(schema), F.lit("."), quote_if_needed(name))
