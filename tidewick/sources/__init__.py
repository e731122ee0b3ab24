"""Readers, parsers, writers and the tables that jobs persist between runs."""
