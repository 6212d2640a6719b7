"""Pipelines and the named jobs built on them."""
