"""Text preparation for language-model training: filtering, deduplication, formatting, tokenization and packing.

The rest of the library does not depend on this package.
"""
