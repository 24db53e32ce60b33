"""DataFrame -> DataFrame operators of the order flow."""
