"""txsieve: data-quality and reporting jobs for transaction tables on Spark.

The library loads typed CSV into an append-only raw layer (bronze), labels review
text with sentiment, applies named validation rules, quarantines failing rows with
their reasons, removes exact duplicates (silver), counts failures per rule, and
builds daily revenue and quarantine reports (gold). Every step is a DataFrame
transformation, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
