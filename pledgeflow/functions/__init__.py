"""Shared column expressions, schemas and grouped statistics."""
