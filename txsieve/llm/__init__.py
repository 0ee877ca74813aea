"""Operators that prepare text for language-model training, each a Spark job.

Every module holds one operator with a general interface over any DataFrame and a
thin job ``(spark, root)`` that applies it to the tables under ``root``. Nothing
else in the library imports this subpackage.
"""
