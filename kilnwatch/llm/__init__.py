"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with a ``text`` column and, where documented, ``doc_id``, ``lang`` or ``source``.
Unless an operator states otherwise:

* words are delimited by ASCII whitespace;
* null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
* texts are never truncated;
* each input row produces one output row, so duplicates are preserved and empty input produces empty output;
* extra columns are passed through, except that an output column replaces an input column with the same name.

Nothing else in the library imports this package.
"""
