"""Operators that prepare text corpora for language-model training.

Every module holds one operator with its general interface; ``queries`` holds
the ready-made jobs over a folder of tables.
"""
