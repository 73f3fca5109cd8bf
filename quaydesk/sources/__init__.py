"""Readers and writers for input tables, export files, warehouse tables and relational databases."""
