"""Data sources and sinks: declared tables, calendars, views and stored results."""
