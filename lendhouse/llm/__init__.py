"""Corpus preprocessing for language model training: filtering, deduplication, redaction, mixing and tokenization.

Operators take documents with a bigint `doc_id` and a string `text`. Unless documented otherwise, they
preserve all input rows and columns and add their output columns, overwriting any with the same name.
"""
