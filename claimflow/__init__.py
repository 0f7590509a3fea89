"""claimflow: triage of customer claims on Spark.

Cleans yearly claim exports, fits reusable features, trains and calibrates
classifiers, routes each claim to automatic rejection, human review or
automatic approval, enforces per-client approval limits, prices the decisions
and reports model quality and data drift, all as DataFrame jobs.
"""

__version__ = "0.1.0"
