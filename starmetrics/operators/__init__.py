"""Reusable DataFrame transformations, independent of any specific star schema or model."""
