"""Readers and writers for declared tables, text files, keyed tables and saved models."""
