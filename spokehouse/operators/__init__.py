"""DataFrame operators Spark does not ship: current versions, global ranks, as-of joins, checks."""
