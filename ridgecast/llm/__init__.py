"""Operators that prepare text corpora for language-model training.

The operators take DataFrames with the columns ``doc_id`` and ``text`` and, where required,
``lang`` and ``source``. They fall into two groups, which handle duplicate and null ids differently:

* Row-wise operators (``outliers``, ``quality``, ``language``, ``toxicity``, ``token_counts``,
  ``periodic_runs``) return one row per input row, including duplicates and rows with a null id.
  ``spelling`` likewise counts the words of every row.
* Operators that aggregate a document's result across tasks (``parity_join``, ``decontamination``,
  ``mixing``, ``pitman_yor``, ``repeated_passages``) key on its id, which must be an integer. They
  drop rows with a null id and keep one row per id (``frames.deduplicate_by_id``).

All operators treat null text as empty, return an empty result for empty input, and overwrite any
input column that has the same name as an output column.
"""
