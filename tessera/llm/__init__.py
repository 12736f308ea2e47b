"""Operators for preparing language-model training data.

Each module holds one operator over a DataFrame of documents (or web pages) and
the job that applies it to the table in a folder. Documents have the columns
``doc_id, text, lang, source``; further columns pass through untouched.
"""
