"""Preparation of text corpora for language-model training.

Operators take a DataFrame of documents and parameters and return a DataFrame;
``jobs`` applies them to the tables of a folder.
"""
