"""roadpulse: road-speed feed analytics on Spark DataFrames.

The library turns per-minute road-speed readings and a road-segment map into
per-segment daily reports: reading counts and mean speeds by data-quality tier,
delay against free-flow and typical speed, and bottleneck episodes (runs of slow
minutes).  Every step is a DataFrame -> DataFrame function built from Spark's
own scans, joins, aggregates and windows, so one run can cover any number of
days and any cluster size.
"""

__version__ = "0.1.0"
