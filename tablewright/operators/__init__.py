"""Operators for building, loading, updating, versioning and reading tables."""
