"""Text corpus preprocessing for language model training.

``pseudo_likelihood``  fluency scoring with a bidirectional window network
``decontamination``    benchmark contamination detection
``digest_index``       incremental exact deduplication across loads
``sharding``           seeded shuffling into shard files
``url_rules``          list-based and learned URL rules
``toxicity``           toxicity classification with character n-gram embeddings
``language_id``        language identification with Kneser-Ney character models
``jaccard_join``       near-duplicate detection
``sanitisation``       sanitisation of PII and the terms that reveal it
``packing``            training sequence packing under multiple constraints
``queries``            jobs that run each step on a data directory

Documents are rows with an integer ``doc_id`` and a string ``text``. Nothing else in spinledger
depends on this package.
"""
