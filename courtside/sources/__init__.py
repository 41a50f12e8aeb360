"""Readers for the input tables and writers for stored tables."""
