"""Readers for the raw log, the app dictionary, geocoding replies and stored profiles."""
