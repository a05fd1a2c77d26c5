"""precinct: public-safety incident and census analytics on Apache Spark.

The package turns differently shaped police open-data feeds into one clean
incident table, prepares census areas beside it and produces municipal
reports.  Every operator is a DataFrame -> DataFrame (or Column -> Column)
function, so jobs compose with ``DataFrame.transform`` and run wherever
Spark runs.
"""

__version__ = "0.1.0"
