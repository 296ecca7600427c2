"""Readers and writers for the cohort's tables and sequence files."""
