"""Reconcile product sales with verification calls, survey answers and registrations on Spark."""

__version__ = "0.1.0"
