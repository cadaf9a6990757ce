"""Reusable DataFrame transformations for harvesting, cleaning and analysing listings."""
