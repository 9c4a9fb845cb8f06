"""Table profiling, cleaning, feature preparation and k-means segmentation on Spark.

Subpackages:

* ``sources``   -- Parquet and JDBC sources read with declared schemas;
* ``functions`` -- column expressions: missing values, bins, derived features;
* ``operators`` -- DataFrame-to-DataFrame operators: relational, profiling,
  quantiles, cleaning, preprocessing and k-means;
* ``plans``     -- the jobs built from them, each a function of a session and
  a folder of tables;
* ``streaming`` -- the sales feed read as a stream.
"""

__version__ = "0.1.0"
