"""Customer analytics and churn modelling on Apache Spark.

``functions``  column expressions
``sources``    schemas, readers and table storage
``operators``  reusable DataFrame transformations
``models``     churn prediction models
``plans``      batch jobs that read, transform and write
``streaming``  streaming jobs that update tables as data arrives
``queries``    predefined queries over a directory of tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship the few NumPy functions with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
