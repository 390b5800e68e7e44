"""Analytical queries on complaints, in addition to the three stored reports."""
