"""Retail sales cleaning, forecasting and forecast analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

from kilocast.history import SalesHistory
from kilocast.models.boosting import SalesModel
from kilocast.models.settings import BoostingSettings
from kilocast.models.store import load_model, save_model
from kilocast.schema import SalesDataError
from kilocast.session import build_session
from kilocast.sources.outputs import Outputs
from kilocast.sources.tables import read_history

__all__ = [
    "BoostingSettings",
    "Outputs",
    "SalesDataError",
    "SalesHistory",
    "SalesModel",
    "build_session",
    "load_model",
    "read_history",
    "save_model",
]

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
