"""Data catalog: the aspect proposal log, persisted state and reports."""
