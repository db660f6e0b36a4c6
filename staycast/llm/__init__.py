"""Operators that turn a raw text corpus into training data for language models.

========================  =====================================================================
``quality``               Labels lines as content or boilerplate, and filters documents
``toxicity``              Scores toxicity, including spaced-out or misspelt insults
``urls``                  Allows or blocks URLs using rules and character-level models
``licenses``              Detects licence texts and notices by canonical digests
``simhash``               Groups near-duplicate documents by fingerprint Hamming distance
``embedding_duplicates``  Groups near-duplicate embeddings by cosine similarity
``language_model``        Scores texts with n-gram counts stored in a Bloom filter
``mixing``                Computes sampling rates to meet each domain's target token share
``packing``               Bin-packs tokenised documents to minimise the sequence count
``chat``                  Renders each dialogue once from every participant's perspective
========================  =====================================================================

Operators take DataFrames and read only the columns they specify, so extra columns never cause
name collisions. ``queries`` applies each operator to its input table.
"""
