"""Tests for ringback.streaming."""
