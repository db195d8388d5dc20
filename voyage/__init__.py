"""Passenger-manifest preparation and survival-model experiments on Spark.

The package turns raw passenger manifests (typed tables or raw CSV export
lines) into prepared model inputs, fits and scores a logistic-regression
survival model with Spark MLlib, evaluates hold-out scores with exact ROC
statistics, and runs repeated or planned experiments.  Everything is a
DataFrame job: functions take DataFrames or table folders and return
DataFrames, so Catalyst plans the work and the cluster carries it.

Sub-packages:

* ``functions``  -- column expressions (derived features, hash draws, CSV fields)
* ``sources``    -- table loading, CSV read/write, synthetic rows, export lines
* ``operators``  -- preparation, splitting, encoding, fitting, metrics, checks
* ``plans``      -- whole jobs over a table folder, one function per job
* ``streaming``  -- the same jobs over tables that arrive as streams
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
