"""Operators that turn raw text, web pages and transcripts into language-model training data."""
