"""Spark-native uplift analytics for retail marketing experiments.

The package profiles raw loyalty-programme tables, checks that the treated and
control arms are comparable, turns a purchase log into point-in-time client
features, fits one response model per arm with MLlib to estimate each client's
uplift, and evaluates a ranking with uplift@k, the Qini curve and its area.

Everything is a ``DataFrame -> DataFrame`` function that takes column names as
arguments, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
