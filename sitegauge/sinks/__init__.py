"""Sinks for users and downstream systems: summary CSV files, a SQL table and URL lists."""
