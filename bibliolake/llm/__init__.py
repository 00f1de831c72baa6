"""Operators that prepare text for training language models.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables ``documents``, ``benchmark``, ``labels`` and
``conversations``. A null text counts as an empty one everywhere, and every
operator reads only the columns it names, so further columns never clash.
"""
