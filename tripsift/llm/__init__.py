"""Jobs that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; :mod:`tripsift.llm.queries` applies
each to a folder of Parquet tables.
"""
