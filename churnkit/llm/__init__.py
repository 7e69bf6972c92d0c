"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents and the job that
applies it to a folder of tables.  Operators take the names of the columns
they need and read no others, so extra columns never clash.
"""
