"""Operators that prepare text documents as training data for language models.

Each module holds one operator. All take a DataFrame with an integer id column
(`doc_id`) and a text column (`text`); further columns may be there and never
matter. Null text counts as empty text.
"""
