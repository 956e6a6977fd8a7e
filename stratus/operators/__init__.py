"""DataFrame-to-DataFrame operators of the weather engine."""
