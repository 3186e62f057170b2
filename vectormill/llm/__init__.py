"""Operators that prepare text, conversations and embeddings for training language models.

Documents are rows with an integer `doc_id` and a `text` column. Offsets and lengths are measured
in code points. The rest of the library does not depend on this package.
"""
