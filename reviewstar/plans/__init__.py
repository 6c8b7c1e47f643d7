"""Whole loads through the layers, and one job per published result."""
