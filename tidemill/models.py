"""Loaders for text models. Each runs inside a task and returns a function from texts to answers.

Bind a loader's arguments with `functools.partial` and hand it to an `AnswerStore`.
"""

import json
import os
import re
import urllib.error
import urllib.request
import zlib
from collections import Counter
from http import HTTPStatus

import numpy as np

from tidemill.operators.matrices import unit_rows
from tidemill.operators.models import Model, Refusal

_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
_REFUSAL_STATUSES = (HTTPStatus.BAD_REQUEST, HTTPStatus.REQUEST_ENTITY_TOO_LARGE)


def onnx_encoder(folder: str, window: int = 512) -> Model:
    """A pretrained encoder from `model.onnx` and `tokenizer.json` in a folder that every executor has.

    A text's vector is the mean of its token vectors, scaled to length 1. A text of more than `window`
    tokens is encoded window by window, so all of it counts.
    """
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{folder}/tokenizer.json")
    tokenizer.no_padding()
    tokenizer.no_truncation()
    room = window - tokenizer.num_special_tokens_to_add(is_pair=False)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(f"{folder}/model.onnx", options)

    def token_sum(token_ids: list[int]) -> np.ndarray:
        ids = np.array([token_ids], dtype=np.int64)
        offered = {
            "input_ids": ids,
            "attention_mask": np.ones_like(ids),
            "token_type_ids": np.zeros_like(ids),
        }
        token_vectors = session.run(
            None, {wanted.name: offered[wanted.name] for wanted in session.get_inputs()}
        )[0]
        return token_vectors[0].sum(axis=0)

    width = len(token_sum([0]))

    def encode(text: str) -> np.ndarray:
        tokens = tokenizer.encode(text, add_special_tokens=False)
        tokens.truncate(room)
        framed = tokenizer.post_process(tokens)
        return sum(
            (token_sum(part.ids) for part in (framed, *framed.overflowing) if part.ids),
            np.zeros(width),
        )

    return lambda texts: unit_rows(np.stack([encode(text) for text in texts])).astype(
        np.float32
    )


def hashed_encoder(dimension: int = 256) -> Model:
    """An encoder that needs no weights: damped word counts, hashed with a sign into `dimension` values.

    It places texts by shared words and knows nothing of meaning. Use it to try a job out or as a baseline.
    """

    def encode(text: str) -> np.ndarray:
        counts = Counter(re.findall(r"\w\w+", text.lower()))
        hashes = np.fromiter(map(zlib.crc32, map(str.encode, counts)), np.int64)
        weights = np.where(hashes & 1, 1, -1) * (
            1 + np.log(np.fromiter(counts.values(), np.float64))
        )
        return np.bincount((hashes >> 1) % dimension, weights, dimension)

    return lambda texts: unit_rows(np.stack([encode(text) for text in texts])).astype(
        np.float32
    )


def _post(url: str, key_variable: str | None, payload: dict, timeout: float) -> dict:
    """Failures that may pass are raised as OSError, which the caller's quota retries."""
    headers = {"Content-Type": "application/json"}
    if key_variable:
        headers["Authorization"] = f"Bearer {os.environ[key_variable]}"
    request = urllib.request.Request(url, json.dumps(payload).encode(), headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return json.load(response)
    except urllib.error.HTTPError as error:
        if (
            error.code in _RETRYABLE_STATUSES
            or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        ):
            raise
        failure = Refusal if error.code in _REFUSAL_STATUSES else RuntimeError
        raise failure(f"{url} answered {error.code} {error.reason}") from error


def create_embedding_client(
    url: str, model: str, key_variable: str | None = None, timeout: float = 120
) -> Model:
    """A pretrained encoder behind an `/embeddings` endpoint.

    `key_variable` names the environment variable in which executors find the key, so it is in no plan or log.
    """

    def encode(texts: list[str]) -> list[list[float]]:
        entries = _post(url, key_variable, {"model": model, "input": texts}, timeout)[
            "data"
        ]
        return [
            entry["embedding"]
            for entry in sorted(entries, key=lambda entry: entry["index"])
        ]

    return encode


def create_chat_client(
    url: str, model: str, key_variable: str | None = None, timeout: float = 300
) -> Model:
    """A language model behind a `/chat/completions` endpoint. A prompt that it refuses gets the reason."""

    def write(prompt: str) -> str | Refusal:
        payload = {
            "model": model,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt}],
        }
        try:
            return _post(url, key_variable, payload, timeout)["choices"][0]["message"][
                "content"
            ]
        except Refusal as refusal:
            return refusal

    return lambda prompts: [write(prompt) for prompt in prompts]
