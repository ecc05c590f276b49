"""Reusable DataFrame operators: page parsing, cleaning, tagging, and skew-resistant medians and ordering."""
