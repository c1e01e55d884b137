"""Season-to-season projection of football players' points per game, built on Spark.

The package turns play-level feed records and season-total workbooks into per-position
feature tables, fits and summarises least-squares models, scores held-out seasons and
reports data-quality findings along the way. Every step is a DataFrame transformation, so
the same code runs on a laptop session and on a large cluster.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

__all__ = ["__version__"]

# Functions that run inside tasks (Pandas batches, stateful stream steps) are shipped
# with their code, so executors need PySpark but not this package installed.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
