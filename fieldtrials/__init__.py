"""Field-trial analytics on Spark.

Reads the raw files of a breeding program's season (field books, NIR scans,
test-weight readings, hand corrections, trial protocols and last season's plot
file), cleans and merges them into one table of plots, keeps the observations
each trial's protocol asks for, and fits per-group linear and mixed models to
give adjusted genotype means (least-squares means) within sites, across sites
and across seasons.  Everything is a plain function from DataFrames to a
DataFrame; the named jobs in :mod:`fieldtrials.jobs` wire them to a folder of
input tables.
"""

__version__ = "0.1.0"
