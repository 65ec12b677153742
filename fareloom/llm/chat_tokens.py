"""Convert rendered dialogues to token ids and loss masks for training. Requires the ``tokenizers`` package."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fareloom.llm.batches import map_texts
from fareloom.llm.chat import TURN_END, TURN_START
from fareloom.sources.files import Location

_VIEW_KEYS = ("conv_id", "part", "assistant")


def tokenize_views(views: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``input_ids`` and an equal-length ``loss_mask`` for each row from ``render_participant_views``.

    ``tokenizer_file`` is the JSON file of a trained tokenizer, to which the two turn markers are added as special
    tokens. A token contributes to the loss if its last character is in a loss span. Empty input produces no rows.
    """
    spark = views.sparkSession
    definition_broadcast = spark.sparkContext.broadcast(
        Location(spark, tokenizer_file).read().decode()
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        tokenizer = _load_chat_tokenizer(definition_broadcast.value)
        encodings = [
            tokenizer.encode(text, add_special_tokens=False)
            for text in batch["text"].to_pylist()
        ]
        masks = [
            _build_loss_mask(enc.offsets, spans)
            for enc, spans in zip(encodings, batch["loss_spans"].to_pylist())
        ]
        input_ids = [enc.ids for enc in encodings]
        return {name: batch[name] for name in _VIEW_KEYS} | {
            "input_ids": input_ids,
            "loss_mask": masks,
        }

    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in views.select(*_VIEW_KEYS).dtypes
    )
    schema = f"{key_schema}, input_ids array<int>, loss_mask array<boolean>"
    return map_texts(
        views.select(*_VIEW_KEYS, "text", "loss_spans"), encode_batch, schema
    )


@lru_cache(maxsize=1)
def _load_chat_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([TURN_START, TURN_END])
    tokenizer.no_truncation()
    return tokenizer


def _build_loss_mask(offsets: list[tuple[int, int]], spans: list[dict]) -> np.ndarray:
    boundaries = [
        boundary for span in spans for boundary in (span["start"], span["end"])
    ]
    return np.searchsorted(boundaries, [end for _, end in offsets]) % 2 == 1
