"""Forward-fill each run's last valid insert size model across batches that may complete out of order."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strandline.operators.batch_models import BATCH_KEY, SERIES_KEY, model_columns
from strandline.sources.versions import VersionedTable
from strandline.streaming.arrivals import start

_MODEL_TYPE = "struct<model_batch_no: long, mean: double, std: double, max_size: int, prior: double>"
_SIZES_TYPE = "struct<n_pairs: long, facing: array<struct<size: long, n_facing: long>>>"
_OUTPUT_SCHEMA = (
    "batch_size int, run_id long, batch_no long, sizes string, model string"
)


def _emit_ready_batches(
    series: tuple, arrived: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit each batch once all earlier batches have arrived.

    The state holds the next expected batch number, the last valid model and a buffer of out-of-order batches.
    """
    next_batch_no, model, pending_json = state.get if state.exists else (0, None, "[]")
    pending = dict(json.loads(pending_json))
    ready = []
    for pdf in arrived:
        pending |= {
            row.batch_no: (row.sizes, row.model)
            for row in pdf.itertuples()
            if row.batch_no >= next_batch_no
        }
    while next_batch_no in pending:
        sizes, batch_model = pending.pop(next_batch_no)
        model = batch_model or model
        ready.append((*series, next_batch_no, sizes, model))
        next_batch_no += 1
    state.update((next_batch_no, model, json.dumps(list(pending.items()))))
    if ready:
        yield pd.DataFrame(ready, columns=[*BATCH_KEY, "sizes", "model"])


class InsertModels:
    """The streaming equivalent of `forward_fill_models`, fed by `batch_summaries`. Rows are immutable once written."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = VersionedTable(spark, f"{path}/table", _OUTPUT_SCHEMA)

    def follow(
        self, summaries: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        serialized = summaries.selectExpr(
            *BATCH_KEY,
            "to_json((n_pairs, facing)) AS sizes",
            "nvl(to_json(model), '') AS model",
        )
        state_schema = "due long, model string, early string"
        ready = serialized.groupBy(*SERIES_KEY).applyInPandasWithState(
            _emit_ready_batches,
            _OUTPUT_SCHEMA,
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        return start(ready, self.table.append, self.path, interval)

    def current(self) -> DataFrame:
        parsed_columns = {
            "sizes": from_json("sizes", _SIZES_TYPE),
            "model": from_json("model", _MODEL_TYPE),
        }
        df = (
            self.table.read()
            .withColumns(parsed_columns)
            .select(*BATCH_KEY, "sizes.n_pairs", *model_columns(), "sizes.facing")
        )
        n_fitting_sql = "aggregate(facing, 0L, (so_far, own) -> so_far + if(own.size <= max_size, own.n_facing, 0))"
        return df.withColumn("n_fitting", expr(n_fitting_sql)).drop("facing")
