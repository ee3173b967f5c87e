"""DataFrame operators of the logbook reports, each a pure DataFrame -> DataFrame function."""
