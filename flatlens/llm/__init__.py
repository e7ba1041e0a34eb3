"""Training-data operators: deduplication, cleaning, scoring, mixing and tokenising of texts.

Nothing else in the library imports this subpackage. Every operator takes DataFrames and the
names of their id and text columns, and returns a DataFrame; :mod:`flatlens.llm.jobs` applies
them to the tables of a data folder.
"""
