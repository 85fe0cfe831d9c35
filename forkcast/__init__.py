"""forkcast: Spark-native analytics over local-business review data.

Every job is a function from DataFrames to DataFrames built on the public
DataFrame, SQL, ML and Structured Streaming APIs.  Sub-packages:

* ``sources``   - declared schemas, table readers, CSV export and table upserts
* ``functions`` - column expressions (tokenizing, clock and point parsing, ...)
* ``operators`` - reusable relational building blocks (quantile bins, ranks,
  histograms, profiles, splits, pairwise distances, near-duplicate search)
* ``plans``     - the analysis jobs themselves (flattening, inspections, places,
  text, reviewers, classification, regression, validation)
* ``streaming`` - incremental versions of the tip roll-ups
* ``jobs``      - one ``(spark, data_dir) -> DataFrame`` runner per job
"""

__version__ = "0.1.0"
