"""Text preparation for language-model training data: tokens, duplicates, leaks, toxicity, web pages.

Each module holds one operator on DataFrames; ``jobs`` applies them to the stored tables.
Functions that run inside tasks work on Arrow batches cut into slices of bounded size.
"""
