"""DataFrame -> DataFrame operators of the order validation domain."""
