"""tallyhouse: a Spark-native sales warehouse.

Loads landing sales files into a raw table, deduplicates orders, splits them
into lookup tables and an orders fact table, publishes revenue and profit
reports, and checks every layer with data-quality and reconciliation tests.
Everything is expressed as DataFrame or SQL operations so that Spark plans and
distributes the work.
"""

__version__ = "0.1.0"
