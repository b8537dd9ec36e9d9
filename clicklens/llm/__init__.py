"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions over DataFrames, and at its end the
query that applies it to a folder of tables:

* ``tokens``           exact token ids with a cache of repeated words
* ``packing``          documents into fixed-length training sequences
* ``token_counts``     token counts of whole texts
* ``site_quality``     document quality with host and path evidence
* ``quality_rules``    rule cascade ordered by rejection per cost
* ``language``         language of a text by cross-parsing
* ``decontamination``  passages of benchmark items inside documents
* ``simhash``          near-duplicate groups by fingerprint distance
* ``token_files``      compressed token-id files and their reader
* ``sharding``         balanced shards of a corpus
* ``chat``             conversations as shared-prefix trees
"""
