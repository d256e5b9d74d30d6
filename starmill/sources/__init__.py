"""Readers and writers for raw rating files and the stored input tables."""
