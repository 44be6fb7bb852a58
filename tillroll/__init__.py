"""Tillroll turns a retailer's landed order, customer and product files into clean tables and profit reports."""

__version__ = "0.1.0"
