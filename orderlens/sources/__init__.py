"""Readers and writers for the order tables."""
