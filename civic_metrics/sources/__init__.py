"""Typed readers for the sources and writers for the outputs."""
