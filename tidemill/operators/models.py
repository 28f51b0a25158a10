"""Batched text model inference on DataFrames, with rate limiting and response caching."""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType

from tidemill.sources.tables import read_or_empty
from tidemill.workspace import materialize

# A model returns one response per input text, or a `Refusal` for a text it rejects.
# A loader creates the model inside a task; see `tidemill.models` for common loaders.
Model = Callable[[list[str]], Sequence]
ModelLoader = Callable[[], Model]

_DIGEST_COLUMN = "text_digest"
_REFUSAL_FIELD = StructField("refusal", StringType())


class Refusal(ValueError):
    """The model rejected an input text, for example because it is too long."""


@dataclass(frozen=True)
class Quota:
    """Job-wide limits for a model service. Set `requests_per_minute` to None to disable rate limiting.

    `seconds_per_request` is the latency of a slow request and determines the required concurrency.
    """

    requests_per_minute: float | None = 1000
    texts_per_request: int = 250
    seconds_per_request: float = 10.0
    attempts: int = 6
    first_retry_seconds: float = 1.0

    def callers(self, spark: SparkSession) -> int:
        """Return the number of tasks needed to saturate the rate limit, capped at the cluster's parallelism."""
        required_tasks = math.ceil(
            self.requests_per_minute * self.seconds_per_request / 60
        )
        return max(1, min(required_tasks, spark.sparkContext.defaultParallelism))


def _with_rate_limit_and_retries(
    model: Model, quota: Quota, min_interval: float
) -> Model:
    """Wrap `model` to allow one call per `min_interval` seconds and retry with exponential backoff."""
    next_call_time = time.monotonic()

    def call_model(texts: list[str], attempt: int = 1) -> Sequence:
        nonlocal next_call_time
        time.sleep(max(0.0, next_call_time - time.monotonic()))
        next_call_time = time.monotonic() + min_interval
        try:
            return model(texts)
        except OSError:
            if attempt == quota.attempts:
                raise
        time.sleep(quota.first_retry_seconds * 2 ** (attempt - 1))
        return call_model(texts, attempt + 1)

    return call_model


def apply_model(
    df: DataFrame,
    text_column: str,
    load_model: ModelLoader,
    output_field: StructField,
    quota: Quota = Quota(),
) -> DataFrame:
    """Add the model's response (`output_field`) or `refusal` to each row. Every evaluation calls the model again.

    Each task loads the model once. If a rate limit is set, it is split evenly across `quota.callers`
    tasks. Connection errors and timeouts are retried; any other error fails the task.
    """
    arrow_type, min_interval = to_arrow_type(output_field.dataType), 0.0
    if quota.requests_per_minute:
        num_tasks = quota.callers(df.sparkSession)
        df, min_interval = (
            df.repartition(num_tasks),
            60 * num_tasks / quota.requests_per_minute,
        )

    def run_inference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call_model = _with_rate_limit_and_retries(load_model(), quota, min_interval)
        for batch in batches:
            for start in range(0, len(batch), quota.texts_per_request):
                request = batch.slice(start, quota.texts_per_request)
                responses = list(call_model(request[text_column].to_pylist()))
                # Check for Exception because the task's copy of the `Refusal` class may differ from the model's.
                outputs = pa.array(
                    [None if isinstance(r, Exception) else r for r in responses],
                    arrow_type,
                )
                refusals = pa.array(
                    [str(r) if isinstance(r, Exception) else None for r in responses],
                    "string",
                )
                yield request.append_column(output_field.name, outputs).append_column(
                    _REFUSAL_FIELD.name, refusals
                )

    return df.mapInArrow(
        run_inference, StructType([*df.schema, output_field, _REFUSAL_FIELD])
    )


@dataclass(frozen=True)
class ModelResponseCache:
    """Parquet-backed cache of model responses and refusals, keyed by text digest. Use one `table` per model.

    Only distinct, uncached texts are sent, so duplicates, reruns and re-imports use no quota. If a rate limit
    is set, responses are saved in batches, so an interruption or executor failure loses at most one batch.
    """

    load_model: ModelLoader
    table: str
    quota: Quota = Quota()

    def with_answers(
        self, df: DataFrame, text_column: str, output_field: StructField
    ) -> DataFrame:
        """Add the model's response (`output_field`) or `refusal` to each row. Both are null if the text is null."""
        cache_field = StructField("answer", output_field.dataType)
        schema = StructType(
            [StructField(_DIGEST_COLUMN, StringType()), cache_field, _REFUSAL_FIELD]
        )
        hashed = df.withColumn(_DIGEST_COLUMN, F.sha2(text_column, 256))
        texts = (
            hashed.select(_DIGEST_COLUMN, F.col(text_column).alias("text"))
            .dropna()
            .dropDuplicates([_DIGEST_COLUMN])
        )
        cache_misses = texts.join(
            read_or_empty(df.sparkSession, self.table, schema),
            _DIGEST_COLUMN,
            "left_anti",
        )
        for batch in self._waves(cache_misses):
            responses = apply_model(
                batch, "text", self.load_model, cache_field, self.quota
            )
            responses.drop("text").write.mode("append").parquet(self.table)
        cached = read_or_empty(df.sparkSession, self.table, schema).withColumnRenamed(
            "answer", output_field.name
        )
        return hashed.join(cached, _DIGEST_COLUMN, "left").drop(_DIGEST_COLUMN)

    def with_embeddings(
        self, df: DataFrame, text_column: str, name: str = "embedding"
    ) -> DataFrame:
        """Add the embedding of `text_column` to each row. Requires a model that returns vectors."""
        return self.with_answers(
            df, text_column, StructField(name, ArrayType(FloatType()))
        ).drop(_REFUSAL_FIELD.name)

    def _waves(self, texts: DataFrame) -> Iterator[DataFrame]:
        if not self.quota.requests_per_minute:
            yield texts
            return
        files = materialize(texts, "unanswered").inputFiles()
        reader = texts.sparkSession.read.schema(texts.schema)
        num_tasks = self.quota.callers(texts.sparkSession)
        for start in range(0, len(files), num_tasks):
            yield reader.parquet(*files[start : start + num_tasks])
