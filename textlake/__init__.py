"""textlake: labelled-text preparation, features, training and evaluation on Spark DataFrames.

Scalar operators live in :mod:`textlake.functions` (``Column -> Column``), table operators in
:mod:`textlake.operators` (``DataFrame -> DataFrame``), readers and writers in
:mod:`textlake.sources`, models in :mod:`textlake.models`, end-to-end jobs in
:mod:`textlake.plans` and streaming jobs in :mod:`textlake.streaming`.
"""

__all__ = ["functions", "operators", "sources", "models", "plans", "streaming"]
