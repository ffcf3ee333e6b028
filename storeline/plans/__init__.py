"""Batch plans over the web store: current state, views, dashboards, history and quality checks."""
