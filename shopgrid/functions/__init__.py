"""Column expressions shared by the jobs: money, ratios, windows, statistics."""
