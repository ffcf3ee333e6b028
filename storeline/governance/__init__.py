"""Data governance: business glossary, term assignment and PII masking."""
