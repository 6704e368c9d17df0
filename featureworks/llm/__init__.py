"""Operators that prepare text corpora for language-model training.

Each module holds one operator. Functions that take DataFrames are the general interface;
functions that take ``(spark, data_dir)`` apply an operator to the tables of a data folder.
Nothing outside this subpackage imports it.
"""
