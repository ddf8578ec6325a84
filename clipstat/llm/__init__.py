"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own parameters, and a query function
of (spark, folder) that applies it to a whole table of the folder.
"""
