"""Readers for the input tables and storage for results."""
