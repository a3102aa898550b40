"""cleanlens: assess and clean tables at scale on Apache Spark.

Every report is a DataFrame.  Operators are plain functions from DataFrames to
DataFrames (``df.transform`` friendly), grouped by what they do:

* ``cleanlens.operators`` - checks, duplicates, cleaning, normalisation,
  profiles, drift and scores on any DataFrame;
* ``cleanlens.sources`` - table loading, raw CSV lines and files, sinks;
* ``cleanlens.plans`` - the end-to-end jobs over the customer exports and the
  uploaded CSV files;
* ``cleanlens.streaming`` - the same checks on streams and incremental runs.
"""

__version__ = "0.1.0"
