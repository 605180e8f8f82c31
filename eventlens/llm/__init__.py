"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Documents have the columns ``doc_id`` and ``text``; pages
have ``url`` and ``html``. Columns added by an operator overwrite input columns with the same name,
and all other columns pass through.
"""
