"""ledgerscore: wallet credit scoring for lending-protocol activity logs, built on Spark.

The package turns raw transaction logs into one 0-1000 credit score per wallet:
clean and type the log, derive 32 behavioural features per wallet, score them with an
explainable rule scorecard, penalise isolation-forest outliers, refine with a regression
forest, and report statistics, score bands and cohort profiles as DataFrames.
"""

__version__ = "0.1.0"
