"""Validation of serial numbers captured on calls against sales and registrations."""
