"""Operators Spark has no single built-in for, written as DataFrame jobs."""
