"""Models trained on historical scans and comparisons."""
