"""DataFrame-to-DataFrame operators. None of them opens its own inputs or writes output."""
