"""Run a query and record the physical plan of every step it executes."""

from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.classic.dataframe import DataFrame

from loadaudit.catalog import all_queries

# Tag runs through the session config, which is inherited by the session a streaming query clones.
_RUN_CONF_KEY = "spark.tests.run"


class Run(NamedTuple):
    rows: pa.Table
    plans: list[str]


class PlanRecorder:
    def __init__(self, monkeypatch):
        self._plans = defaultdict(list)
        for action in ("checkpoint", "collect", "toArrow"):
            monkeypatch.setattr(
                DataFrame, action, self._recording(getattr(DataFrame, action))
            )
        monkeypatch.setattr(
            DataFrame, "write", property(self._recording(DataFrame.write.fget))
        )

    def run(self, spark, query_name, folder, with_plans):
        session = spark.newSession()
        run_id = f"{query_name} on {folder}"
        if with_plans:
            session.conf.set(_RUN_CONF_KEY, run_id)
        return Run(
            all_queries()[query_name](session, folder).toArrow(), self._plans[run_id]
        )

    def _recording(self, action):
        def wrapper(df, *args):
            if run_id := df.sparkSession.conf.get(_RUN_CONF_KEY, None):
                self._plans[run_id].append(
                    df._jdf.queryExecution().executedPlan().toString()
                )
            return action(df, *args)

        return wrapper
