"""Corpus preparation for LLM training: text extraction, language detection, deduplication, tokenization and sharding.

The operators take DataFrames with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise,
null text is treated as empty, other columns pass through, and output columns replace input columns of the same name.
"""
