"""Preparing text for language-model training: deduplication, filtering, packing, search, archives.

Nothing outside this subpackage imports it.
"""
