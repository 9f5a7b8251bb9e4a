"""Readers for the stored tables, minute CSV folders and the category document."""
