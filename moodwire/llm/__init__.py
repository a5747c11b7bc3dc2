"""Text corpus preparation for language model training.

Provides filters (``quality``, ``near_duplicates``, ``decontamination``), scanners (``licenses``,
``personal_data``), encoders (``token_counts``, ``pieces``, ``chat``) and outputs (``sharding``,
``token_files``). Documents are rows with an integer ``doc_id`` and a ``text`` column. The rest of
the library does not depend on this package.
"""
