"""DataFrame -> DataFrame operators: the mart transform, loads, staging and quality checks."""
