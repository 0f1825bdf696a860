"""Resolvers: what gives every planned (name, type) a status and its answers.

Two kinds share one output shape (``schemas.STAGED``):

* :class:`ScriptedResolver` answers from a table of responses, such as a
  recorded or test script. It is a join, so it scales like any other join.
* :class:`ClientResolver` calls a DNS client on the executors through
  ``mapInPandas``, one client per task, with one retry pass per batch.

Both follow the lookup job's retry policy: a first outcome in ``retry_on``
(by default every outcome but ``ok``, as any DNS exception triggers the retry)
gets exactly one more call, and the second outcome counts.
"""

from __future__ import annotations

import sys

import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnstrail.schemas import ANSWERS, STAGED, STATUSES

# The functions below run in executor Python workers; ship them by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_RETRY_ON = tuple(s for s in STATUSES if s != "ok")


def _outcome(status: str) -> "F.Column":
    return F.struct(F.lit(status).alias("status"), F.array().cast(ANSWERS).alias("records"))


class ScriptedResolver:
    """Answers from a response table ``(name, record_type, attempt, status, records)``.

    Call k for a (name, type) gets the row with ``attempt`` k, or else the one
    with the highest attempt below k. A listed name with no row for the type
    answers ``noanswer``; a name not listed answers ``nxdomain``. Exact
    repeats of a response row do not matter.
    """

    def __init__(self, responses: DataFrame, retry_on: Iterable[str] = DEFAULT_RETRY_ON):
        self.responses = responses
        self.retry_on = tuple(retry_on)

    def _by_name(self) -> DataFrame:
        answer = F.struct("status", "records")
        per_type = self.responses.groupBy("name", "record_type").agg(
            F.max_by(answer, F.when(F.col("attempt") <= 1, F.col("attempt"))).alias("first"),
            F.max_by(answer, F.when(F.col("attempt") <= 2, F.col("attempt"))).alias("second"),
        )
        return per_type.groupBy("name").agg(
            F.collect_list(F.struct("record_type", "first", "second")).alias("_script")
        )

    def resolve(self, plan: DataFrame) -> DataFrame:
        """Stage every row of ``plan`` (name, record_type, type_pos, ...)."""
        joined = plan.join(self._by_name(), "name", "left")
        entry = F.get(F.filter("_script", lambda t: t["record_type"] == F.col("record_type")), 0)
        missing = F.when(F.col("_script").isNull(), _outcome("nxdomain")).otherwise(_outcome("noanswer"))
        first = F.coalesce(entry["first"], missing)
        second = F.coalesce(entry["second"], missing)
        retried = first["status"].isin(*self.retry_on)
        counted = F.when(retried, second).otherwise(first)
        extra = [c for c in plan.columns if c not in ("name", "record_type", "type_pos")]
        return joined.select(
            *extra,
            "name",
            "record_type",
            "type_pos",
            counted["status"].alias("status"),
            F.when(counted["status"] == "ok", counted["records"])
            .otherwise(F.array().cast(ANSWERS))
            .alias("records"),
            F.when(retried, 2).otherwise(1).alias("calls"),
            F.current_timestamp().alias("resolved_at"),
        )


def _lookup_batches(make_client, retry_on, retry_wait, at_once):
    import pandas as pd

    def run(batches):
        client = make_client()

        def look_up(name, record_type):
            return client.lookup(name, record_type), pd.Timestamp.now(tz="UTC")

        def look_up_all(pairs):
            with ThreadPoolExecutor(at_once) as pool:
                return list(pool.map(look_up, pairs["name"], pairs["record_type"]))

        for pdf in batches:
            found = look_up_all(pdf)
            calls = [1] * len(found)
            retry = [i for i, ((status, _), _) in enumerate(found) if status in retry_on]
            if retry:
                if retry_wait:
                    time.sleep(retry_wait)
                for i, again in zip(retry, look_up_all(pdf.iloc[retry])):
                    found[i], calls[i] = again, 2
            results, times = [result for result, _ in found], [at for _, at in found]
            out = pdf.copy()
            out["status"] = [s for s, _ in results]
            out["records"] = [
                [{"value": v, "ttl": t} for v, t in recs] if s == "ok" else [] for s, recs in results
            ]
            out["calls"] = pd.Series(calls, index=out.index, dtype="int32")
            out["resolved_at"] = pd.Series(times, index=out.index, dtype="datetime64[us, UTC]")
            yield out

    return run


class ClientResolver:
    """Looks up each planned pair with a DNS client on the executors.

    ``make_client`` is called once per task and must return an object with
    ``lookup(name, record_type) -> (status, [(value, ttl), ...])``. Failed
    lookups of a batch are retried after one shared wait of ``retry_wait``
    seconds; each lookup is stamped with the time of its last answer.
    ``partitions`` sets the number of tasks, one for each core by default: the
    cost is waiting on nameservers, not bytes, so the plan is spread wider than
    its size alone would suggest. Each task keeps up to ``at_once`` lookups
    under way; above 1, the client's ``lookup`` must be safe to call from
    several threads.
    """

    def __init__(
        self,
        make_client: Callable[[], object],
        retry_on: Iterable[str] = DEFAULT_RETRY_ON,
        retry_wait: float = 1.0,
        partitions: int | None = None,
        at_once: int = 1,
    ):
        self.make_client = make_client
        self.retry_on = frozenset(retry_on)
        self.retry_wait = retry_wait
        self.partitions = partitions
        self.at_once = at_once

    def resolve(self, plan: DataFrame) -> DataFrame:
        extra = [c for c in plan.columns if c not in ("name", "record_type", "type_pos")]
        src = plan.select(*extra, "name", "record_type", "type_pos")
        src = src.repartition(self.partitions or plan.sparkSession.sparkContext.defaultParallelism)
        schema = T.StructType(list(src.schema.fields) + list(STAGED.fields[3:]))
        return src.mapInPandas(_lookup_batches(self.make_client, self.retry_on, self.retry_wait, self.at_once), schema)
