"""Preparing text for language-model training: one module for each operator, `jobs` runs them over a folder of tables."""
