"""Warehouse table definitions and atomic writes."""
