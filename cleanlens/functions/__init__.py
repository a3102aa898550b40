"""Shared column expressions, role rules and the similarity ratio."""
