"""Temporary SQL views over the output of incremental and streaming jobs."""

from wattfold.plans.marts.incremental import (
    IncrementalDemandWeather,
    IncrementalGridStrain,
    IncrementalMeterHealth,
)
from wattfold.sources.store import Store
from wattfold.streaming.alerts import StrainAlertStream
from wattfold.streaming.marts import MeterHealthStream
from wattfold.streaming.meter_state import MeterStateStream, OutageStream
from wattfold.streaming.silences import ReadingGapStream

_JOBS = (
    IncrementalGridStrain,
    IncrementalDemandWeather,
    IncrementalMeterHealth,
    MeterHealthStream,
    MeterStateStream,
    OutageStream,
    ReadingGapStream,
    StrainAlertStream,
)


def register_live_views(store: Store) -> None:
    """Register a snapshot of each job's output as a temp view named after the job.

    A view is empty if its job has not run.
    """
    for job in (job_cls(store) for job_cls in _JOBS):
        job.read().createOrReplaceTempView(job.name)
