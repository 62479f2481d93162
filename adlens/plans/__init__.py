"""Whole jobs built from the operators, and one function per named query."""
