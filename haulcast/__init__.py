"""Harvest forecasting and haulage planning for many plantation sites, on Spark.

The library cleans daily operating logs, merges field-form submissions into one
timeline per site, derives lag, trailing-mean and calendar features, picks a
forecaster by time-ordered cross-validation and turns each site's next-day
forecast into trips needed, expected unhauled fruit and an alert level.  Every
job is a ``DataFrame -> DataFrame`` function keyed by ``site_id`` so that the
work spreads over a cluster.
"""

__version__ = "0.1.0"
