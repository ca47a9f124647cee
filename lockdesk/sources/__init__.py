"""Readers for the raw desk feeds and writers for the stored mart tables."""
