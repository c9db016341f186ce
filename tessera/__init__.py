"""tessera: predictive analytics on Spark DataFrames.

Functions take and return DataFrames: profile tables, prepare and select
features, run statistical tests, fit and diagnose regression and
classification models, score new rows with saved pipelines, forecast many
series at once, cluster rows, mine frequent item sets and score text
sentiment.  The caller owns the SparkSession; only model-sized results
(coefficients, centroids, small matrices) ever reach the driver.
"""

__version__ = "0.1.0"
