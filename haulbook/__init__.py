"""Road-freight billing and audit on Apache Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` the batch jobs and analyses built from them, ``streaming`` their
streaming counterparts and ``learning`` the models that help auditors prioritize reviews.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions used in tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
