"""Per-file parsers that extract cells from workbooks and positioned text from PDFs.

They support the features used by sales exports and raise on anything else. Column naming, type
inference, line layout and sales extraction are done in Spark.
"""
