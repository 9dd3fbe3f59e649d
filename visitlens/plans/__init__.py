"""Whole queries over a folder of inputs, each a function of (spark, folder)."""
