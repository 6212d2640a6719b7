"""Operators that turn raw web text into training data for language models.

Each module holds one operator, with its own general interface, and the job
that applies it to a folder of tables. The rest of the library does not use
this subpackage.
"""
