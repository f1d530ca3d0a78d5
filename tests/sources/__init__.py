"""Tests for ringback.sources."""
