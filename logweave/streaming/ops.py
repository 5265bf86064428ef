"""Stream-specific column steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL = "arrival_ts"


def stamp_arrival(sdf: DataFrame, column: str = ARRIVAL) -> DataFrame:
    """Stamp rows with their arrival (processing) time, unless they carry one.

    In a stream the stamp is the micro-batch's time; records from a broker
    already carry their ingest time, which is used as given.
    """
    if column in sdf.columns:
        return sdf
    return sdf.withColumn(column, F.current_timestamp())
