"""courtside: head-to-head game logs to team features, win-probability models and brackets on Spark.

Every public function takes and returns Spark DataFrames. Inputs are the delivered tables of many
leagues (game results, box scores, knockout results, seeds, ranking snapshots, a scoring template and
raw result files); outputs are cleaned games, per-team season features, Elo ratings, pairwise model
inputs, MLlib models and their scores, evaluation reports, predictions and predicted brackets.
"""

__all__ = ["CURRENT_SEASON"]

#: The season whose pairs are scored and whose bracket is predicted.
CURRENT_SEASON = 2026
