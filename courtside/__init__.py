"""Head-to-head contest analytics on Spark.

Turns saved ratings pages into typed team-season ratings, reconciles team names
across publishers, cleans and audits contest logs, builds pairwise difference
features, trains a cross-validated win-probability model and resolves many
knockout brackets at once.  Every job is a function from DataFrames (or a
folder of input tables) to a DataFrame.
"""

__all__ = ["jobs"]
