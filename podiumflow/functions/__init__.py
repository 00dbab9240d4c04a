"""Shared column expressions for consistent handling of strings, numbers, timestamps and JSON."""
