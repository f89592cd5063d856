"""Data-driven matching: threshold tuning, n-gram weights, a pair classifier and record linkage."""
