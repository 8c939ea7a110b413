"""Whole jobs over a folder of tables, and the analytics store build."""
