"""Readers for the raw tables and landed archive data."""
