"""lexigraph: word-graph text classification as Spark DataFrame jobs.

Documents become graphs of words (vocabulary, windowed co-occurrence, PMI
edges), graphs are scored by graph classifiers, and predictions are
evaluated as tables.  Every operator is a function from DataFrames to
DataFrames so that Catalyst plans the whole pipeline.
"""

__all__ = ["session", "tables"]
