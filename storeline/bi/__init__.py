"""Ingest a BI tool's projects, spaces, charts and dashboards from crawled API responses."""
