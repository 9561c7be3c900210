"""Text corpus preparation for language model training: filtering, deduplication, scanning, mixing, tokenization.

Operators take DataFrames and read only their documented input columns, so extra columns
cannot cause name collisions. The rest of the package does not import this subpackage.
"""
