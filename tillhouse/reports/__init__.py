"""Analytical reports computed from the cleaned sales and the data marts."""
