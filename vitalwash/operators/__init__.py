"""DataFrame -> DataFrame operators of the cleaning engine."""
