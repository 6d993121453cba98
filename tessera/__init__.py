"""tessera: daily market features, table operations and forecasting data work on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions grouped by layer:

* ``tessera.sources``   - input schemas, reads, table helpers and sinks
* ``tessera.functions`` - column expressions (ratios, sentinels, calendar)
* ``tessera.operators`` - reusable operators (rolling windows, ranks, EMAs,
  keyed merges, series indexing and windowing, scaling, metrics, models)
* ``tessera.plans``     - the jobs built from them (panel, features, refresh,
  forecasting experiment, filing audit)
* ``tessera.streaming`` - the streaming merge of price revisions
* ``tessera.jobs``      - one entry point per job, taking ``(spark, root)``
"""

__all__ = ["FeatureConfig"]

from tessera.config import FeatureConfig
