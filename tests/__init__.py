"""Tests for ringback."""
