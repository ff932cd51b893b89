"""Preparing text for training language models: filters, deduplication, sharding, packing.

Every module holds one operator on a documents table. Operators read only the
columns they name, so other columns may have any name and type.
"""
