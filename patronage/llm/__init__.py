"""Text corpus preparation for language model training.

``quality``          rule failure tracking, versioned policies and ablations
``toxicity``         a classifier regularised against identity-term swaps
``urls``             URL filtering by host rules, then by the ratio of two character language models
``packing``          best-fit packing of tokenised documents into sequences
``decontamination``  benchmark contamination detection by latent semantic retrieval
``token_counts``     incremental token counts that avoid full re-encoding after edits
``sharding``         sharding stratified by source
``simhash``          near-duplicate grouping
``language_model``   log probabilities from a backoff automaton
``secrets``          incremental credential scanning
``phrases``          partitioned frequent-phrase mining and collocations
``lines``            line deduplication using a perfect-hash index
``whitening``        embedding whitening by Lanczos bidiagonalisation
``queries``          queries that apply these operators to a directory of tables

A documents table has an integer ``doc_id`` and a ``text`` column. Either may contain nulls or duplicates. Operators
read only the columns they reference, so extra columns never affect them, regardless of their names.
"""
