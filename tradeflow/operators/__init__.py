"""DataFrame -> DataFrame operators of the trade warehouse."""
