"""Approximate monitoring metrics that shuffle small, mergeable sketches instead of rows."""
