"""Tests for the marketspark package."""
