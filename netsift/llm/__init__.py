"""Operators that turn stored documents and pages into language-model training data."""
