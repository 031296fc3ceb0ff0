"""shoplens: merchant analytics on Apache Spark.

Loads shop, payment and page-view data, reports spend and traffic, ranks
shops and goods, and keeps restart-safe live payment counters.  Every
operator is a function from DataFrames to a lazy DataFrame built from
Spark's own expressions; callers choose the action.

Subpackages
-----------
functions   column expressions: strict parsing, calendar keys, scores
sources     tables, raw text drops, the warehouse, JDBC and the payment topic
operators   reports, rankings, data checks and merges over DataFrames
streaming   the live payment counters and their keyed store
plans       named jobs that read a data folder and run the operators
"""

__version__ = "0.1.0"
