"""Sentiment scoring with a pretrained text classifier exported to ONNX.

The model directory must contain `model.onnx` and `tokenizer.json`, as written by standard
exporters. Executors need this package, `onnxruntime` and `tokenizers` installed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.sources.files import Location

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"

_WINDOWS_PER_CALL = 32


@dataclass(frozen=True)
class LanguageModel:
    """A sentiment classifier with labels ordered from most negative to most positive."""

    folder: str
    window_tokens: int = 512

    @property
    def name(self) -> str:
        return self.folder.rstrip("/").rpartition("/")[2]

    def with_positive_chance(self, reviews: DataFrame) -> DataFrame:
        """Add `p_positive`, using a length-weighted average over token windows for long texts."""
        spark = reviews.sparkSession
        spark.sparkContext.addFile(self.folder, recursive=True)
        folder_name = Location.of(spark, self.folder).name
        window_tokens = self.window_tokens

        @F.pandas_udf("double")
        def score_sentiment(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            scorer = _Scorer(Path(SparkFiles.get(folder_name)), window_tokens)
            for texts in batches:
                yield pd.Series(scorer.chances(texts.fillna("").tolist()))

        return reviews.withColumn("p_positive", score_sentiment("reviewText"))


class _Scorer:
    """ONNX inference session and tokenizer, loaded once per task."""

    def __init__(self, model_dir: Path, window_tokens: int):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            str(model_dir / MODEL_FILE), options
        )
        self._tokenizer = Tokenizer.from_file(str(model_dir / TOKENIZER_FILE))
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._text_tokens = window_tokens - self._tokenizer.num_special_tokens_to_add(
            False
        )

    def chances(self, texts: list[str]) -> np.ndarray:
        """Return each text's probability of positive sentiment, or 0.5 if it has no tokens."""
        windows = [
            (row, ids) for row, text in enumerate(texts) for ids in self._windows(text)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        weighted_sums, token_counts = np.zeros((2, len(texts)))
        for start in range(0, len(windows), _WINDOWS_PER_CALL):
            rows, token_ids = map(
                list, zip(*windows[start : start + _WINDOWS_PER_CALL])
            )
            lengths = np.array([len(ids) for ids in token_ids])
            np.add.at(weighted_sums, rows, self._classify(token_ids, lengths) * lengths)
            np.add.at(token_counts, rows, lengths)
        return np.divide(
            weighted_sums,
            token_counts,
            out=np.full(len(texts), 0.5),
            where=token_counts > 0,
        )

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        if not encoding.ids:
            return []
        encoding.truncate(self._text_tokens)
        first_window = self._tokenizer.post_process(encoding)
        return [window.ids for window in (first_window, *first_window.overflowing)]

    def _classify(self, token_ids: list[list[int]], lengths: np.ndarray) -> np.ndarray:
        attention_mask = np.arange(lengths.max()) < lengths[:, None]
        input_ids = np.zeros(attention_mask.shape, np.int64)
        input_ids[attention_mask] = np.concatenate(token_ids)
        available_inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name]
            for spec in self._session.get_inputs()
        }
        logits = self._session.run(None, inputs)[0].astype(float)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (
            exp_logits @ np.linspace(0, 1, exp_logits.shape[1]) / exp_logits.sum(axis=1)
        )
