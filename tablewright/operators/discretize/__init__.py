"""Compute bin edges for a numeric column and label each row with its bin."""
