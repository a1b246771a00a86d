"""quarterbook: Spark-native ETL and reporting for quarterly accounting filings.

The package turns raw quarterly ledger files of health-plan operators into
typed expense facts, validates and enriches them from the operator registry,
loads text exports into typed tables and runs the growth, regional and
above-average reports.  Every step is a plain ``DataFrame -> DataFrame`` (or
``Column -> Column``) function so Catalyst can optimise the whole chain.
"""

__version__ = "0.1.0"
