"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``flowlens.llm.jobs`` applies them to
the tables of a folder with production parameters.
"""
