"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame and returns a DataFrame; ``jobs`` holds the
corpus jobs that read a folder of tables. Text columns may hold NULL, empty
or very long values.
"""
