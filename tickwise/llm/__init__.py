"""Preparation of training text for language models.

Operators take a DataFrame of documents (``doc_id``, ``text`` and any other
columns) and return DataFrames; :mod:`tickwise.llm.jobs` holds ready-made jobs
of ``(spark, tables_dir)``. Nothing else in the library imports this package.

- ``exact_dedup``    groups of equal texts by length, prefix hash and full hash
- ``near_dedup``     near-copies by similarity sketches, banding and exact checks
- ``quality_rules``  text statistics with risk-controlled cut-offs
- ``quality_model``  a kernel classifier of document quality
- ``mixing``         sampling sources to target weights
- ``packing``        length buckets and token-budget batches
- ``token_files``    token ids in seekable compressed files
- ``chat``           conversations as training text that parses back
- ``secrets``        passwords, keys and tokens in texts
- ``licences``       licence texts and notices by digest
- ``decontaminate``  benchmark passages found by shared windows and cut out
- ``merkle``         one digest for a dataset, and proofs for its records
- ``ranked_search``  the best matching documents of each query
"""
