"""Typed readers for the input tables and the versioned collection store."""
