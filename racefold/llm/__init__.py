"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation, most with a ``..._job(spark, base)`` that applies it to a whole
table of the base folder:

- ``preferences``: preference pairs as one prompt and two masked completions
- ``neighbours``: nearest vectors through a neighbour graph
- ``page_text``: main text of web pages, by the layout most pages of a host agree on
- ``byte_bpe``: byte-level BPE encoding and decoding
- ``toxicity``: toxicity scores learnt from toxic examples and unlabelled text
- ``passages``: passages that repeat across documents, word for word or nearly
- ``curve_shards``: shards along a Hilbert curve, for file pruning on several columns
- ``quality``: quality rules as a ledger of bits, and policies over it
- ``simhash``: near-duplicate groups by fingerprints that differ in few bits
- ``personal_data``: e-mail, IP, card and phone numbers by rules and a tagger of word shapes
- ``conversation_repair``: the cheapest edits that make user and assistant take turns
- ``spelling_variants``: words one character away from a more frequent one
- ``source_mix``: how much of each source a training mix takes

Nothing else in the library imports this package.
"""
