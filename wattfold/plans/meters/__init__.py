"""Analyses of meter readings and outages."""
