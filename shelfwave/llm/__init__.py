"""Operators that prepare a text corpus for training a language model.

They take documents with ``doc_id`` and ``text``, and read no other column unless documented.
Reused intermediate results are materialized in the shared scratch folder, so losing an executor
only reruns its active tasks. Nothing else in the library imports this package.
"""
