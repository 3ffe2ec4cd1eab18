"""Operators for preparing language-model training data at scale.

Filters, near-duplicate detection, privacy, mixing, packing and vector search
over tables of documents, web pages and embeddings.  Each module holds one
operator; :mod:`pairforge.llm.queries` applies them to whole tables.
"""
