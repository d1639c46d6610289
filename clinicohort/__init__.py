"""clinicohort: patient cohorts and disease-prediction models from clinical event tables, on Spark.

Layers:
  sources/    declared table schemas, readers, CSV round trips and validated ingestion
  functions/  column expressions: value cleaning, warning-score bands, seeded randomness
  operators/  DataFrame -> DataFrame building blocks: pivots, fills, labels, cohorts, metrics,
              imputation, neighbours and resampling
  models/     Spark ML training, tuning, evaluation and scoring
  plans/      end-to-end jobs taking (spark, data_dir)
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
