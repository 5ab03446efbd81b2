"""A quality gate between Landing and Bronze."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import enrolments as E
from strata.plans import batch
from strata.sources import landing as L

RATES = {c: f"{c.lower()}_null_rate" for c in E.CRITICAL_COLUMNS}

QUALITY_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("run_date", T.DateType()),
    T.StructField("landed_lines", T.LongType()), *[T.StructField(rate, T.DoubleType()) for rate in RATES.values()],
    T.StructField("kept_share", T.DoubleType()), T.StructField("passed", T.BooleanType()),
])


@dataclass(frozen=True)
class QualityGate:
    """Measures a date's landed lines and decides whether the run may go on.

    It passes when no critical field is null in more than ``most_null`` of the
    lines, and Silver's rules would keep at least ``least_kept`` of the date's
    Bronze batch. A date without lines passes and has no shares.
    """

    most_null: float = 0.03
    least_kept: float = 0.93

    def measure(self, landed: DataFrame, day: dt.date, lines: int) -> dict:
        shares = dict.fromkeys([*RATES.values(), "kept_share"])
        if lines:
            nulls = landed.agg(*[F.count_if(F.col(c).isNull()) for c in RATES]).first()
            shares.update({rate: n / lines for rate, n in zip(RATES.values(), nulls)})
            judged = batch.with_reasons(batch.bronze_batch(landed, F.col(L.PARTITION)))
            rows, dropped = judged.agg(F.count(F.lit(1)), F.count("reason")).first()
            shares["kept_share"] = (rows - dropped) / rows
        passed = not lines or (
            all(shares[rate] <= self.most_null for rate in RATES.values()) and shares["kept_share"] >= self.least_kept)
        return {"run_date": day, "landed_lines": lines, **shares, "passed": passed}
