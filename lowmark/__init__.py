"""Supply replenishment for printer fleets, on Apache Spark.

Ingests level reports and delivery lists from workbooks and exports a CSV of low supplies that have
not been shipped yet. See ``lowmark.plans.runs`` for an overview of the pipeline.
"""

__version__ = "0.1.0"
