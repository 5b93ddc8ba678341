"""Relational operators: cleaning, de-duplication, merging and analytical reports."""
