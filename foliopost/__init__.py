"""PySpark jobs that generate investor confirmations for mutual fund distributors.

There are two *products*: a *SIP* is a recurring purchase plan and a *lump sum* is a one-off purchase. A *client* is
identified by a distributor account and a client code (*UCC*). Each week's SIPs and large purchases are joined to the
client list and confirmed in one message per investor and product.
"""

import sys

from pyspark import cloudpickle

from foliopost.run import Run

__all__ = ["Run"]

# Pickle the few helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
