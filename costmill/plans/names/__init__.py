"""Resolution of user-entered names to canonical names through the alias dictionary."""
