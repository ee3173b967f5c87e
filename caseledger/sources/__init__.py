"""Readers for the logbook tables and for raw CSV sheet exports."""
