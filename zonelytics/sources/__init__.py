"""Readers for landed feeds and ZIP lookups."""
