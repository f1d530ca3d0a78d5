"""Tests for ringback.functions."""
