"""Tests for ringback.models."""
