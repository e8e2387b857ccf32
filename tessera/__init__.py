"""tessera: tabular analytics jobs on Spark.

Profiling, cleaning and staging of raw records, a star-schema warehouse with
dense surrogate keys and key checks, ranked and grouped reports over it,
wide-to-long reshaping, feature correlation, and classifier training on
imbalanced labels.  Every operator takes and returns a Spark ``DataFrame`` so
that Catalyst plans the whole job and the work runs on the executors.
"""

__version__ = "0.1.0"
