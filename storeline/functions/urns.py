"""Build and parse catalog URNs for datasets, columns and other entities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of the catalog's URN formats.
PLATFORM = "urn:li:dataPlatform:"
DATASET = "urn:li:dataset:"
FIELD = "urn:li:schemaField:"
CHART = "urn:li:chart:"
DASHBOARD = "urn:li:dashboard:"
CONTAINER = "urn:li:container:"
USER = "urn:li:corpuser:"
GLOSSARY_TERM = "urn:li:glossaryTerm:"
GLOSSARY_NODE = "urn:li:glossaryNode:"

ENVIRONMENT = "PROD"

_DATASET_URN_PATTERN = rf"(?s)\A{DATASET}\({PLATFORM}([^,]*),(.*),{ENVIRONMENT}\)\z"


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and string literals; null if any column is null."""
    return F.concat(*[F.lit(part) for part in parts])


def dataset_urn(
    platform: Column | str, *name_parts: Column | str, env: str = ENVIRONMENT
) -> Column:
    """Build a dataset URN, concatenating the given columns and string literals as its name."""
    return concat_parts(f"{DATASET}({PLATFORM}", platform, ",", *name_parts, f",{env})")


def field_urn(dataset: Column, field: Column) -> Column:
    """Build the URN of a dataset column."""
    return concat_parts(f"{FIELD}(", dataset, ",", field, ")")


def dataset_platform(urn: Column) -> Column:
    """Extract the platform from a dataset URN; null if the URN is malformed."""
    return F.get(F.regexp_extract_all(urn, F.lit(_DATASET_URN_PATTERN), 1), 0)


def dataset_name(urn: Column) -> Column:
    """Extract the name from a dataset URN; null if the URN is malformed."""
    return F.get(F.regexp_extract_all(urn, F.lit(_DATASET_URN_PATTERN), 2), 0)
