"""Preparing documents and conversations for language-model training.

Each module holds one job over DataFrames: counting and encoding tokens,
packing, chat formatting, URL filtering, language identification, and four
ways of finding repeated text.  ``tables`` has one function of a Spark session
and a data folder per job.  Nothing outside this package imports it.
"""
