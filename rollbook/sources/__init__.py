"""Readers for source files and writers for tables and extracts."""
