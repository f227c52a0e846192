"""Preparing text corpora for language-model training: filters, deduplication, scans and packing.

Every operator takes and returns DataFrames; :mod:`armscope.llm.queries` applies them to
stored tables. Nothing outside this package depends on it.
"""
