"""Tests of ringback.plans."""
