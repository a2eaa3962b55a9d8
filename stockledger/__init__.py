"""Daily inventory valuation on Spark.

The package turns an item master, stock movements, an effective-dated cost
history and sparse stock counts into a per-branch, per-item daily ledger of
net movement, units on hand, current and previous cost, selling prices and the
holding gain caused by cost changes.  Around the ledger it offers the reusable
temporal operators the ledger is built from, data-quality and analysis reports
over the same tables, streaming maintenance of running figures, and sinks that
rewrite only the partitions or keys a run owns.

Everything is expressed with DataFrames and built-in Spark functions, so
Catalyst and whole-stage code generation plan and run the work.
"""

__version__ = "0.1.0"
