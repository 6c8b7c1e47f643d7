"""Shared steps of the jobs: read the landing tables, run the first load and one delta load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewstar.plans import loads
from reviewstar.sources import landing
from reviewstar.sources.tables import Warehouse


@dataclass
class Inputs:
    cases: DataFrame
    deliveries: DataFrame
    lexicon: DataFrame


def inputs(spark: SparkSession, data_dir: str, deliveries: bool = True) -> Inputs:
    return Inputs(
        cases=landing.read_case_file(spark, data_dir),
        deliveries=landing.read_deliveries(spark, data_dir) if deliveries else None,
        lexicon=landing.read_lexicon(spark, data_dir),
    )


def first_load(spark: SparkSession, data_dir: str, stages: loads.Stages = loads.ALL_STAGES, name: str = "run") -> tuple[Warehouse, Inputs]:
    """A fresh warehouse holding the first load of the historical file."""
    src = inputs(spark, data_dir)
    wh = Warehouse.fresh(spark, name)
    loads.initial_load(wh, src.cases, src.lexicon, stages)
    return wh, src


def one_delta_load(spark: SparkSession, data_dir: str, stages: loads.Stages = loads.ALL_STAGES, name: str = "run") -> tuple[Warehouse, Inputs]:
    """The first load, then every not-yet-loaded delta file (earliest delivery each) as load 1."""
    wh, src = first_load(spark, data_dir, stages, name)
    loads.delta_load(wh, loads.pending_deliveries(wh, src.deliveries), src.lexicon, stages)
    return wh, src


def staged_delta(spark: SparkSession, data_dir: str, stages: loads.Stages, name: str = "run") -> tuple[Warehouse, Inputs, int]:
    """The first load, then the delta lines appended to the raw layer but not yet enriched."""
    wh, src = first_load(spark, data_dir, stages, name)
    load_id = loads.stage_delta(wh, loads.pending_deliveries(wh, src.deliveries))
    return wh, src, load_id
