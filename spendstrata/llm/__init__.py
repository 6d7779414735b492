"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``, processes it without sampling or
truncation, and accepts extra columns with any names. Nothing else in the library
depends on this package.

Each operator's module defines its Spark plan. The vectorized routines that its tasks run are in parentheses:

- filtering: ``language`` (``lattice``), ``quality`` (``robust``), ``toxicity`` (``subwords``) and
  ``secret_scan`` (``randomness``);
- deduplication: ``near_duplicates`` (``minhash``, ``components``), ``passages`` (``chaining``) and ``decontamination``;
- output: ``token_counts`` and ``packing`` (``byte_pairs``, ``pretokens``), and ``sharding``.

``queries`` applies them to a directory of tables. The remaining modules are shared helpers.
"""
