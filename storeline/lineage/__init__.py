"""Data lineage for connectors, feeds and views, and lineage graph traversal."""
