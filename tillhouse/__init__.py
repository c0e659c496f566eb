"""Tillhouse transforms a retail chain's point-of-sale files into clean tables, data marts and reports."""
