"""Sentiment inference with a pretrained neural text classifier exported to ONNX."""

import numpy as np
from pyspark.sql import SparkSession

from reviewmill.operators.sentiment import BatchModel, Predictor

_INFERENCE_BATCH_SIZE = 32


def _read_file_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Return a file's contents. Raises ValueError without opening the file if it exceeds `max_bytes`."""
    file_row = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(f"length <= {max_bytes:d}")
        .first()
    )
    if file_row is None:
        raise ValueError(
            f"{path} has more than the {max_bytes} bytes that may be sent to every executor"
        )
    return bytes(file_row.content)


def load_onnx_classifier(
    spark: SparkSession,
    model_dir: str,
    max_tokens: int = 512,
    max_file_bytes: int = 768 * 1024 * 1024,
) -> BatchModel:
    """The two-class model in `folder`: `model.onnx`, whose first output is the logits, and its `tokenizer.json`.

    The network never sees more than `max_tokens` at a time. A longer text is cut into windows of that length, and
    their logits are averaged by length, so that its end counts as much as its beginning.

    Both files are broadcast, so neither may exceed `max_file_bytes`. Spark frees them once no plan uses the model.
    """
    filenames = "model.onnx", "tokenizer.json"
    files = spark.sparkContext.broadcast(
        [
            _read_file_bytes(spark, f"{model_dir}/{name}", max_file_bytes)
            for name in filenames
        ]
    )
    num_threads = int(spark.conf.get("spark.task.cpus", "1"))

    def load_predictor() -> Predictor:
        import onnxruntime
        from tokenizers import Tokenizer

        model_bytes, tokenizer_json = files.value
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = num_threads
        session = onnxruntime.InferenceSession(
            model_bytes, options, providers=onnxruntime.get_available_providers()
        )
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        pad_id = (tokenizer.padding or {}).get("pad_id", 0)
        tokenizer.no_padding()
        tokenizer.enable_truncation(max_tokens)

        def run_inference(windows: list[list[int]]) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            ids = np.full(mask.shape, pad_id, np.int64)
            ids[mask] = np.concatenate(windows)
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            return session.run(
                None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
            )[0]

        def predict(texts: np.ndarray) -> np.ndarray:
            encodings = enumerate(tokenizer.encode(text) for text in texts)
            windows = [
                (row, chunk.ids)
                for row, encoding in encodings
                for chunk in (encoding, *encoding.overflowing)
            ]
            # Batch windows of similar length together to minimize padding.
            windows.sort(key=lambda window: len(window[1]))
            logit_sums = np.zeros((len(texts), 2))
            weight_sums = np.zeros((len(texts), 1))
            for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
                row_indices, token_ids = map(
                    list, zip(*windows[start : start + _INFERENCE_BATCH_SIZE])
                )
                weights = np.array([[max(len(window), 1)] for window in token_ids])
                np.add.at(logit_sums, row_indices, run_inference(token_ids) * weights)
                np.add.at(weight_sums, row_indices, weights)
            return logit_sums / weight_sums

        return predict

    return BatchModel(load_predictor)
