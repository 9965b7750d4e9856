"""Analyses of regional load, strain and fuel mix."""
