"""gridforce: hourly gridded weather reanalysis to land-surface forcing, on Spark.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function.
Year and variable are ordinary columns, so one plan covers many of each; grids
are parameters. See ``README.md`` for the job list.
"""

__version__ = "0.1.0"
