"""Strict JSON parsing on top of Spark's VARIANT type.

VARIANT distinguishes missing fields from nulls and ``"1"`` from ``1``, but Spark's parsers ignore
trailing content after the first value. The input is therefore wrapped in an array with a trailing
sentinel, and is valid only if the sentinel is the array's second element.

The field accessor functions return SQL strings so that they can be composed.
"""

from pyspark.sql import DataFrame

_END_SENTINEL = "end of the JSON text"

# True if ``document`` was parsed from exactly one JSON value. Never null.
IS_VALID_JSON = f"(try_variant_get(document, '$[1]', 'string') <=> '{_END_SENTINEL}')"


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Spark inlines a projected expression into every filter that references it. It doesn't inline
    through a generator, so the columns are produced by a single-row generator.
    """
    aliased_exprs = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({aliased_exprs})))")


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse a JSON string column into the VARIANT column ``document``."""
    _allow_duplicate_json_keys(df)
    wrapped_json = f"""'[' || {json_col} || ',"{_END_SENTINEL}"]'"""
    return with_columns_evaluated_once(df, document=f"try_parse_json({wrapped_json})")


def with_json_fields(df: DataFrame, json_col: str, fields_ddl: str) -> DataFrame:
    """Parse the JSON fields declared in ``fields_ddl`` into the struct column ``members``.

    The struct is null unless the input is a single valid object whose fields match the declared
    types. Other fields are validated but not materialized, which makes this faster than
    ``with_parsed_json``.
    """
    _allow_duplicate_json_keys(df)
    parse_expr = f"""from_json(
        '{{"values":[' || {json_col} || ',{{"{_END_SENTINEL}":true}}]}}',
        'values array<struct<{fields_ddl}, `{_END_SENTINEL}`: boolean>>, fault string',
        map('columnNameOfCorruptRecord', 'fault',
            'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    has_sentinel = f"size(_read.values) = 2 AND get(_read.values, 1).`{_END_SENTINEL}`"
    fields_expr = (
        f"IF(_read.fault IS NULL AND {has_sentinel}, get(_read.values, 0), NULL)"
    )
    return with_columns_evaluated_once(df, _read=parse_expr).selectExpr(
        "* EXCEPT (_read)", f"{fields_expr} AS members"
    )


def get_json_field(path: str, data_type: str = "variant") -> str:
    """Return SQL extracting a path like ``.a.b`` from ``document``; null if missing or uncastable."""
    return f"try_variant_get(document, '$[0]{path}', '{data_type}')"


def has_json_field(path: str) -> str:
    """Return SQL testing whether ``document`` has the path, even if null, without copying objects."""
    return f"({get_json_field(path, 'struct<>')} IS NOT NULL OR {get_json_field(path)} IS NOT NULL)"


def cast_if_json_type(value: str, json_type: str, data_type: str) -> str:
    """Return SQL casting a variant to ``data_type``, or null if its type isn't ``json_type``.

    ``json_type`` is ``BIGINT``, ``STRING`` or ``BOOLEAN``.
    """
    return f"IF(schema_of_variant({value}) = '{json_type}', try_cast({value} AS {data_type}), NULL)"


def _allow_duplicate_json_keys(df: DataFrame) -> None:
    """Allow duplicate keys (last value wins), which are valid JSON but Spark rejects by default."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
