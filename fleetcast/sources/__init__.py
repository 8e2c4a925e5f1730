"""Typed readers and writers of the fleet's tables."""
