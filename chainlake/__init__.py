"""chainlake: blockchain ETL and analytics as Spark DataFrame jobs.

Raw checkpoints, transactions and events become a day-partitioned lake,
exchange swaps become one USD-valued trade table, trades become a price
feed, DeFi events become five ledgers, and wallet snapshots become
positions and holdings.  Every operator is a DataFrame transformation, so
Catalyst plans whole jobs and the same code serves batch backfills and
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
