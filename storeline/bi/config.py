"""Configuration for BI ingestion: entity filters and naming options."""

from collections.abc import Mapping
from dataclasses import dataclass

from storeline.functions.text import NameFilter
from storeline.functions.urns import ENVIRONMENT

BI_PLATFORM = "bi"
# Warehouse types that map to a catalog platform of the same name.
WAREHOUSE_PLATFORMS = (
    "clickhouse",
    "postgres",
    "redshift",
    "snowflake",
    "bigquery",
    "databricks",
    "trino",
    "duckdb",
)


@dataclass(frozen=True)
class IngestConfig:
    """Settings for an ingestion run. By default, all entities are ingested with owners and lineage.

    Args:
        projects, spaces, charts, dashboards: allow/deny filters on entity names.
        platform: overrides the warehouse platform derived from the connection type.
        schema: overrides the warehouse schema defined in the explores, for all tables.
        platform_instance: dataset name prefix, for catalogs with multiple warehouses.
        environment: environment used in warehouse dataset URNs.
        include_organization: whether to add the organization as its projects' parent container.
    """

    projects: NameFilter = NameFilter()
    spaces: NameFilter = NameFilter()
    charts: NameFilter = NameFilter()
    dashboards: NameFilter = NameFilter()
    platform: str | None = None
    schema: str | None = None
    platform_instance: str | None = None
    environment: str = ENVIRONMENT
    include_organization: bool = False
    owners: bool = True
    lineage: bool = True
    base_url: str = "https://bi.example"

    @classmethod
    def from_options(cls, options: Mapping[str, object]) -> "IngestConfig":
        """Parse job options. Name filters may be given as ``{"allow": [...], "deny": [...]}``."""
        kwargs = {
            name: NameFilter(**value) if isinstance(value, Mapping) else value
            for name, value in options.items()
        }
        return cls(**kwargs)
