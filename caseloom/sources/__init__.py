"""Readers for exports and metadata, and writers for outputs."""
