"""Operators that prepare a text corpus for training language models.

Each module holds one operator as a DataFrame function, and beside it the job
that applies it to the stored tables of a folder.
"""
