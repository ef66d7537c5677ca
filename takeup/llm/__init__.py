"""Text preprocessing for language-model training: filter, deduplicate, decontaminate, mix, score and tokenize.

A document DataFrame has an integer ``doc_id`` and a string ``text``. Reporting operators return only their
own output columns, and filtering operators preserve the input columns, so extra columns can have any name
without causing collisions.
"""
