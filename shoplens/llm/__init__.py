"""Preparing text corpora for language-model training, one module per operator.

The operators take DataFrames and return lazy DataFrames, except where they
write files or tables of their own.  Those go under the shared folder that the
session names in ``spark.checkpoint.dir``.  ``shoplens.llm.jobs`` applies each
operator to a folder of tables.
"""
