"""Governed metrics over star schemas, as ordinary Spark DataFrames."""

from starmetrics.functions.masks import Mask, MaskPolicy
from starmetrics.plans.definitions import define_model, extend_model, load_model
from starmetrics.plans.model import Model, ModelError, RequestError
from starmetrics.plans.summaries import Summary
from starmetrics.plans.view import MetricView
from starmetrics.session import build_session
from starmetrics.sources.calendars import Calendar
from starmetrics.sources.tables import Table, Tables
from starmetrics.sources.views import DetailView, publish_view
from starmetrics.sources.warehouse import Warehouse

__all__ = [
    "Calendar",
    "DetailView",
    "Mask",
    "MaskPolicy",
    "MetricView",
    "Model",
    "ModelError",
    "RequestError",
    "Summary",
    "Table",
    "Tables",
    "Warehouse",
    "build_session",
    "define_model",
    "extend_model",
    "load_model",
    "publish_view",
]
