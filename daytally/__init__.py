"""daytally: activity-log analytics on Spark.

Habit marks, planned time blocks and daily self-reports of any number of users are
validated, merged, rolled up into daily, weekly and focus reports, checked for data
quality, turned into leakage-safe time-series features and used to train, compare and
batch-score regression models of a daily productivity score.

Every operator is a function from DataFrames to a DataFrame; ``daytally.plans.jobs``
wires the operators to table folders.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run inside Spark tasks (ordered replays, stream state
# updates) are shipped by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
