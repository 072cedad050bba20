"""Readers and writers for input, output and intermediate tables."""
