"""Operators that turn crawled pages and raw documents into training data for language models.

All operators follow these conventions unless their docstring says otherwise:

- Null text is treated as an empty string. A word is a sequence of characters other than ASCII whitespace.
- IDs may be null or non-unique, and duplicate rows are treated as separate rows.
- An operator that adds columns overwrites input columns of the same name and leaves all others unchanged.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to the session's shared directory, so losing an executor only reruns its tasks.
"""
