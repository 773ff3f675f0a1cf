"""Tests for the gridtally library."""
