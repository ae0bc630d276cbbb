"""Readers for the stored tables and for line streams."""
