"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrame to DataFrame that
works on a table of documents (``doc_id``, ``text`` and any other columns).
``queries`` applies the operators to stored tables. Rules shared by all:

* A null text counts as an empty text.
* Words are runs of characters other than ASCII white space.
* A result column replaces an input column of the same name.
* Intermediate tables go to the shared folder named by ``spark.checkpoint.dir``.
"""
