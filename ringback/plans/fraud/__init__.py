"""Indicators of double-counted or fraudulent sales."""
