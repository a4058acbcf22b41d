"""Readers of the raw inputs, each with a declared schema."""
