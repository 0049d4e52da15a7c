"""Readers of raw extracts and catalog registration."""
