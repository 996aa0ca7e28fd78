"""Operators that turn a raw crawl into training data for language models.

They build on the rest of the library, which does not depend on them. :mod:`.queries` applies each operator to a
table directory.
"""
