"""Corpus operators for training data: search, language, secrets, quality, hosts, line and near
duplicates, toxicity, packing and byte-pair encoding.

Each module holds one operator on DataFrames; ``jobs`` applies them to the tables under a folder.
"""
