"""Readers for the order tables and the landed JSON Lines files."""
