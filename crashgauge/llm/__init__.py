"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. A document is a row with ``doc_id`` and ``text``. Unless
documented otherwise, null text is treated as empty, empty input produces empty output, and output columns overwrite
input columns of the same name. Invalid UTF-8 never causes a failure; operators that decode text replace invalid
bytes with U+FFFD.
"""
