"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. They read only the
columns they specify, so extra columns may have any name. Operators that return documents pass
extra columns through unchanged. Empty input produces an empty result.

Nothing else in feedcheck imports this package.
"""
