"""Notification analytics on Spark.

Batch and streaming jobs over tables of mobile notifications: incremental feed
sync with de-duplication and a deterministic holdout, rule-based extraction of
payment details as column expressions, TF-IDF features and a logistic
classifier with an "unknown" band, evaluation metrics and a model run log.
Every public function takes and returns DataFrames or Columns.
"""

__all__ = ["session"]
