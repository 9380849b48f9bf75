"""seriesflow: daily market time-series analytics on Spark.

Raw observation files are validated and deduplicated into a clean keyed
table, aligned into a date panel, turned into returns and lagged features,
split in time order, standardised with training statistics, explored,
modelled (least squares, Lasso, decision tree, random forest, multilayer
perceptron) and back-tested.  Every step is a DataFrame-to-DataFrame
function; the same functions serve one panel or every series at once.
"""

__version__ = "0.1.0"
