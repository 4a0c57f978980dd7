"""lodestar: composable PySpark DataFrame jobs for four kinds of analytical work.

* indicator panels: cleaning wide exports, star schemas, year-on-year change,
  peer rankings and dashboard views (``lodestar.plans.panel``, ``lodestar.plans.dashboard``);
* geophysics: focal-mechanism catalogs, slip vectors, exact nearest-point joins on
  the sphere and the WGS84 ellipsoid, GPS velocity components
  (``lodestar.plans.catalog``, ``lodestar.plans.slip``, ``lodestar.plans.gps``);
* point clouds: validation, PCA, k-means and per-cluster shape (``lodestar.plans.cloud``);
* grouped statistics: regression screens, Bray-Curtis dissimilarities and
  non-metric ordination (``lodestar.plans.coral``).

Every job takes a SparkSession and the folder that holds its input tables and
returns a lazy DataFrame; nothing is collected unless a result is bounded.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers (pandas UDFs, mapInPandas) are shipped with
# their code, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
