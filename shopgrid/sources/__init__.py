"""Readers for the shop's raw extracts."""
