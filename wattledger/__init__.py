"""Transform an energy broker's CRM exports into sales-order lines and analyse them with Spark."""

import sys

from pyspark import cloudpickle

from wattledger.rules import DEFAULT_RULES, ImportRules

__all__ = ["DEFAULT_RULES", "ImportRules"]

# Pickle executor-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
