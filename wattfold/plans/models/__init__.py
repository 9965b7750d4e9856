"""Nominal model scoring and models fitted to the data."""
