"""Batch inference with a user's trained model across the cluster.

``predict_batch_udf`` hands each Python worker fixed-size NumPy batches; the model is
loaded once per worker by ``make_predict_fn`` and applied to whole batches. The model
is shared with the executors as a broadcast of its weight arrays, so any framework that
can export its weights plugs in the same way. A model can also come as a file of the user's own
format, with a function that reads it.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Sequence
from typing import BinaryIO

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, SparkSession
from pyspark.sql import types as T


def feed_forward_predictor(layers) -> Callable[[], Callable[[np.ndarray], dict]]:
    """``make_predict_fn`` for a feed-forward network given as a broadcast list of
    ``(weights out x in, bias)`` pairs: sigmoid hidden layers and a softmax output, as
    MLlib's perceptron uses."""
    def make_predict_fn():
        weights = layers.value

        def predict(x: np.ndarray) -> dict:
            h = x.astype(np.float64)
            for i, (w, b) in enumerate(weights):
                h = h @ w.T + b
                if i < len(weights) - 1:
                    h = 1.0 / (1.0 + np.exp(-h))
            h = h - h.max(axis=1, keepdims=True)
            e = np.exp(h)
            probs = e / e.sum(axis=1, keepdims=True)
            return {"prediction": probs.argmax(axis=1).astype(np.int32), "probabilities": probs}

        return predict

    return make_predict_fn


def feed_forward_layers(layer_sizes: Sequence[int], flat_weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per-layer ``(weights, bias)`` from MLlib perceptron weights (per layer: a
    column-major out x in matrix, then the bias)."""
    layers = []
    offset = 0
    for n_in, n_out in zip(layer_sizes[:-1], layer_sizes[1:]):
        w = flat_weights[offset:offset + n_in * n_out].reshape(n_in, n_out).T.copy()
        offset += n_in * n_out
        b = flat_weights[offset:offset + n_out].copy()
        offset += n_out
        layers.append((w, b))
    return layers


def classify_batches(make_predict_fn, inputs: Column, width: int, classes: int, batch_size: int = 256) -> Column:
    """A struct ``(prediction, probabilities)`` per row of a fixed-width numeric array."""
    udf = predict_batch_udf(
        make_predict_fn,
        return_type=T.StructType([T.StructField("prediction", T.IntegerType()),
                                  T.StructField("probabilities", T.ArrayType(T.DoubleType()))]),
        batch_size=batch_size,
        input_tensor_shapes=[[width]],
    )
    return udf(inputs)



def predictor_from_file(spark: SparkSession, path: str, load: Callable[[BinaryIO], Callable]) -> Callable[[], Callable]:
    """``make_predict_fn`` for the model file at ``path``, which ``load`` turns into a function of NumPy batches.

    The file is read once and sent to the executors, and each Python worker loads it once. It must fit in the
    Spark driver's memory; files of 2 GB or more can't be read.
    """
    content = spark.sparkContext.broadcast(bytes(spark.read.format("binaryFile").load(path).select("content").first().content))
    return lambda: load(io.BytesIO(content.value))


def subword_bayes_predictor(model) -> Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """``make_predict_fn`` for a bag-of-subwords naive Bayes model given as a broadcast
    ``(log_prior[classes], log_likelihood[classes, vocab])``."""
    return lambda: subword_bayes(*model.value)


def load_subword_bayes(file: BinaryIO) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """The same model from an ``.npz`` file with the arrays ``log_prior`` and ``log_likelihood``."""
    with np.load(file, allow_pickle=False) as arrays:
        return subword_bayes(arrays["log_prior"], arrays["log_likelihood"])


def subword_bayes(log_prior: np.ndarray, log_like: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """P(class 1) of each row of padded ids, counting only positions whose mask is 1."""
    def predict(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        safe = np.clip(ids.astype(np.int64), 0, log_like.shape[1] - 1)
        scores = log_prior[None, :] + (log_like[:, safe] * mask[None, :, :]).sum(axis=2).T
        scores = scores - scores.max(axis=1, keepdims=True)
        e = np.exp(scores)
        return (e[:, 1] / e.sum(axis=1)).astype(np.float64)

    return predict


def score_batches(make_predict_fn, columns: Sequence[Column], widths: Sequence[int],
                  return_type=T.DoubleType(), batch_size: int = 512) -> Column:
    udf = predict_batch_udf(make_predict_fn, return_type=return_type, batch_size=batch_size,
                            input_tensor_shapes=[[w] for w in widths])
    return udf(*columns)
