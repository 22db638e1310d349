"""cuadra: retail, sales-fact and multi-site ledger processing on Spark DataFrames.

Every public function maps DataFrames to DataFrames; the ``run_*`` jobs in
``cuadra.plans`` read a folder of Parquet tables and apply them with the
default parameters of each report.
"""

__version__ = "0.1.0"
