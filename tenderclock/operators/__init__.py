"""DataFrame operators of the deadline calendar, each ``DataFrame -> DataFrame``."""
