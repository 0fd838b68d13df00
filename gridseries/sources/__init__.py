"""Schemas, raw input readers, and output tables."""
