"""Jobs that build models and publish those that pass the data quality gate."""
