"""DataFrame -> DataFrame operators of the analyses."""
