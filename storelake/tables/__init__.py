"""Utilities for catalog table writes, merges, file layout and inspection."""
