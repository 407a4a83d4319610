"""Retail star schema for sales orders and support tickets."""
