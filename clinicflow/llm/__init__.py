"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or crawl records;
``jobs`` applies them to the stored tables with production parameters. Text columns may be
null, empty or very long, ids may repeat or be null, and other columns are ignored unless an
operator says otherwise.
"""
