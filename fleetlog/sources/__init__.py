"""Readers and writers for the fleet tables."""
