"""tessera: feature engineering, model training, evaluation and batch scoring on Spark.

Every operator is expressed with Spark DataFrames, Spark SQL functions and
``pyspark.ml`` stages, so tables never have to fit on one machine.  Only
model-sized results (coefficients, statistics, trial losses) reach the driver.

Sub-packages:

* ``tessera.sources``   -- reading and writing tables (CSV, JSON, Parquet, catalog).
* ``tessera.functions`` -- column expressions: keyed hashing, parsing, labels.
* ``tessera.operators`` -- relational, feature, model, metric and tracking operators.
* ``tessera.plans``     -- named end-to-end jobs built from the operators.
* ``tessera.streaming`` -- restartable incremental jobs (Structured Streaming, merges).
"""

__version__ = "0.1.0"
