"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators follow these rules:

* Null text is treated as empty, and empty input produces an empty result.
* Every input row is a separate document, even if its id is null or duplicated.
* Other columns pass through or are ignored. Output columns overwrite inputs with the same name.
* Texts are processed whole. A task holds a few megabytes of text at a time, or one longer text.
"""
