"""Operators that prepare a text corpus for training language models.

Inputs are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``) or ``pages`` (``page_id``,
``url``, ``html``). Each operator first selects the columns it needs to avoid name collisions.
Operators that filter or modify documents preserve all input columns. Null text is treated as empty,
text is always read in full, and empty input produces empty output. Each operator documents how it
handles null and duplicate IDs.

Nothing else in the library imports this package.
"""
