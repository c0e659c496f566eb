"""Model queries over `data_dir`: each fits a model, saves it and returns its predictions.

Models and evaluation results are written under `output_dir`, or to scratch space if it is not set. Sales
dated before the `cutoff` are used for training; later sales are held out for evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import AS_OF
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.jobs.silver import read_silver
from tillhouse.models import forecast, outlook
from tillhouse.models.segments import fit_segments
from tillhouse.plans.gold import daily_store_sales
from tillhouse.reports.customers import compute_rfm_metrics
from tillhouse.session import run_concurrently, tuned
from tillhouse.sources.lake import open_lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table

_LAST_QUARTER_START = date(2025, 10, 1)
