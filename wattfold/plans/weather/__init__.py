"""City weather analyses and lookups."""
