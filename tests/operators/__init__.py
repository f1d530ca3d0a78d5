"""Tests of ringback.operators."""
