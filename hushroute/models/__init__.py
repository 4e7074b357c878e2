"""Taxi clustering and zone prediction models. Ties are always broken by the lowest zone code."""
