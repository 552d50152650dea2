"""centinela: a Spark-native retail card-fraud warehouse.

The package merges ten raw retail extracts (transactions and their side tables,
customers, account activity, suspicious flags and merchants) into a validated
star schema, publishes it as atomic versions, and answers the fraud questions
asked of it: purchase velocity, merchant losses, fraud rates by category, the
dashboard's KPIs and a family of further risk reports.

Every job is a plain ``DataFrame -> DataFrame`` function planned by Catalyst;
only reading, writing, validation and dense key assignment run actions.
"""

__all__ = ["schemas", "session"]
