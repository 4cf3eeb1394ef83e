"""Preparation of text and vector collections for training language models.

Each module holds one operation on a table of documents (or vectors) and its
general interface; the ``*_report`` functions take ``(spark, folder)``, apply
the operation to a whole stored table and return one row per document.

``line_dedup``        drop lines that many documents share
``ngram_join``        group near copies by their shared word shingles
``byte_repeats``      drop long passages that an earlier document already holds
``quality_rules``     reject documents whose statistics are outliers
``quality_model``     score documents with a small trained network
``toxicity``          score insulting and threatening clauses
``secrets``           find credentials and random-looking strings
``mixing``            choose documents so that sources reach target weights
``piece_tokens``      encode text as sentence pieces, and decode it
``nearest_vectors``   find each query vector's nearest neighbours
``spelling``          group spelling variants of words
``warc``              write and read seekable web archives
``whitening``         turn embeddings into uncorrelated components
"""
