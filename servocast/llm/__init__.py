"""Text corpus preprocessing for language model training: cleaning, deduplication, tokenization and packing.

Nothing else in the library depends on this subpackage.
"""
