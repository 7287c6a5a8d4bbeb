"""Caseloom harmonizes clinical exports with different schemas into one validated patient registry on Spark."""

__version__ = "0.2.0"
