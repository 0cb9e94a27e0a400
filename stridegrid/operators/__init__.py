"""DataFrame -> DataFrame operators of the movement, territory and settlement jobs."""
