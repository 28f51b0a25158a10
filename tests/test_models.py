"""Calling models. Every model, address and key here is made up for the test."""

import io
import json
import time
import urllib.error
import urllib.request
from functools import partial

import numpy as np
import pytest
from pyspark.sql.types import DoubleType, StructField

from tests.support import assert_rows, create_documents_df, collect_sorted_rows
from tidemill import models
from tidemill.operators.models import ModelResponseCache, Quota, Refusal, apply_model
from tidemill.session import temporary_settings

WORDS = ["[UNK]", "[CLS]", "red", "blue"]


def message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode a protobuf message from (field number, value) pairs with integer or bytes values."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    return b"".join(
        (
            encode_varint(tag * 8) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(tag * 8 + 2) + encode_varint(len(value)) + value
        )
        for tag, value in fields
    )


def build_embedding_model(embeddings: np.ndarray) -> bytes:
    """Build a serialized ONNX model that maps each token ID to its row in `embeddings`."""

    def encode_value_info(name: bytes, element_type: int, *trailing_dims: int) -> bytes:
        dims = [
            message((2, b"texts")),
            message((2, b"tokens")),
            *[message((1, size)) for size in trailing_dims],
        ]
        tensor_type = message(
            (1, element_type), (2, message(*[(1, dim) for dim in dims]))
        )
        return message((1, name), (2, message((1, tensor_type))))

    node = message((1, b"table"), (1, b"input_ids"), (2, b"vectors"), (4, b"Gather"))
    weights = message(
        (1, len(embeddings)),
        (1, embeddings.shape[1]),
        (2, 1),
        (8, b"table"),
        (9, embeddings.tobytes()),
    )
    io_fields = (11, encode_value_info(b"input_ids", 7)), (
        12,
        encode_value_info(b"vectors", 1, embeddings.shape[1]),
    )
    return message(
        (1, 7),
        (7, message((1, node), (2, b"lookup"), (5, weights), *io_fields)),
        (8, message((2, 13))),
    )


@pytest.fixture
def service(monkeypatch):
    """Return a helper that stubs `urlopen` with a sequence of response bodies or error codes and records requests."""

    def mock_responses(*responses: dict | int) -> list[urllib.request.Request]:
        requests = []

        def fake_urlopen(request, timeout):
            requests.append(request)
            response = responses[len(requests) - 1]
            if isinstance(response, int):
                raise urllib.error.HTTPError(
                    request.full_url, response, "failed", None, None
                )
            return io.StringIO(json.dumps(response))

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return requests

    return mock_responses


def make_tagged_model_loader(run_tag: float):
    """Return a loader for a stub model whose embeddings include `run_tag` to identify the run that produced them."""
    return lambda: lambda texts: [
        Refusal("no") if text == "refused" else [float(len(text)), run_tag]
        for text in texts
    ]


def test_only_uncached_texts_are_sent_to_model(spark, tmp_path):
    cache_path = f"{tmp_path}/vectors"
    quota = Quota(requests_per_minute=None)
    ModelResponseCache(
        make_tagged_model_loader(1.0), cache_path, quota
    ).with_embeddings(create_documents_df(spark, "a", "a", "bb"), "text")
    documents_df = create_documents_df(spark, "a", "ccc", "a", None, "refused")
    embedded_df = ModelResponseCache(
        make_tagged_model_loader(2.0), cache_path, quota
    ).with_embeddings(documents_df, "text")
    assert_rows(
        embedded_df.select("doc_id", "embedding"),
        enumerate([[1.0, 1.0], [3.0, 2.0], [1.0, 1.0], None, None]),
    )
    assert_rows(
        spark.read.parquet(cache_path).select("refusal"), [(None,)] * 3 + [("no",)]
    )


def test_responses_cached_before_failure_are_reused(spark, tmp_path):
    cache_path = tmp_path / "vectors"
    documents_df = create_documents_df(spark, *"abcdefghijkl")
    quota = Quota(60_000, seconds_per_request=0.002)

    def load_model_or_fail_if_cached():
        if list(cache_path.glob("part-*")):
            raise RuntimeError("A stop made up for the test.")
        return lambda texts: [[1.0, 1.0]] * len(texts)

    coalescing_disabled = temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    with coalescing_disabled, pytest.raises(Exception, match="made up for the test"):
        ModelResponseCache(
            load_model_or_fail_if_cached, str(cache_path), quota
        ).with_embeddings(documents_df, "text")
    embedded_df = ModelResponseCache(
        make_tagged_model_loader(2.0), str(cache_path), quota
    ).with_embeddings(documents_df, "text")
    assert_rows(embedded_df.selectExpr("embedding[1]").distinct(), [(1.0,), (2.0,)])
    assert embedded_df.count() == spark.read.parquet(str(cache_path)).count() == 12


def test_apply_model_respects_rate_limit_and_retries_on_timeout(spark):
    def load_model():
        failures = [TimeoutError()]

        def respond_with_call_time(texts):
            if failures:
                raise failures.pop()
            return [time.monotonic()] * len(texts)

        return respond_with_call_time

    quota = Quota(requests_per_minute=600, texts_per_request=2, seconds_per_request=0.1)
    output_field = StructField("called_at", DoubleType())
    responses_df = apply_model(
        create_documents_df(spark, *"abcdefg"), "text", load_model, output_field, quota
    )
    call_times = sorted(
        {
            called_at
            for (called_at,) in collect_sorted_rows(responses_df.select("called_at"))
        }
    )
    assert len(call_times) == 4 and call_times[-1] - call_times[0] >= 0.29


def test_onnx_encoder_handles_texts_longer_than_context_window(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(
            {word: token_id for token_id, word in enumerate(WORDS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    (tmp_path / "model.onnx").write_bytes(
        build_embedding_model(np.eye(len(WORDS), dtype=np.float32))
    )

    encoder = ModelResponseCache(
        partial(models.onnx_encoder, str(tmp_path), window=3),
        f"{tmp_path}/vectors",
        Quota(None),
    )
    embedded_df = encoder.with_embeddings(
        create_documents_df(spark, "red red red red blue", "green", ""), "text"
    )
    token_counts = np.array([[0, 3, 4, 1], [1, 1, 0, 0], [0, 1, 0, 0]])
    vectors = [
        vector
        for _, vector in collect_sorted_rows(embedded_df.select("doc_id", "embedding"))
    ]
    np.testing.assert_allclose(
        vectors,
        token_counts / np.linalg.norm(token_counts, axis=1, keepdims=True),
        rtol=1e-6,
    )


def test_embedding_client_preserves_input_order_and_reads_api_key_from_env(
    service, monkeypatch
):
    monkeypatch.setenv("MODEL_KEY", "made-up")
    requests = service(
        {"data": [{"index": 1, "embedding": [2.0]}, {"index": 0, "embedding": [1.0]}]}
    )
    encode = models.create_embedding_client(
        "https://models.example.com/embeddings", "m", "MODEL_KEY"
    )
    assert encode(["a", "b"]) == [[1.0], [2.0]]
    assert json.loads(requests[0].data) == {"model": "m", "input": ["a", "b"]}
    assert requests[0].get_header("Authorization") == "Bearer made-up"


def test_chat_client_distinguishes_refusals_from_transient_and_permanent_errors(
    service,
):
    service({"choices": [{"message": {"content": "yes"}}]}, 400, 429, 503, 401)
    generate = models.create_chat_client(
        "https://models.example.com/chat/completions", "m"
    )
    completion, refusal = generate(["short", "too long"])
    assert (
        completion == "yes" and isinstance(refusal, Refusal) and "400" in str(refusal)
    )
    for error_type in (OSError, OSError, RuntimeError):
        with pytest.raises(error_type):
            generate(["any"])
