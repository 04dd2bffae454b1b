"""Compute exact token counts for a SentencePiece BPE model without materializing the tokens.

The model is compiled to a `CountingTransducer`. Texts are split into short chunks that are processed in
parallel. Each chunk is summarized as a map from its possible entry states to an exit state and the number of
tokens emitted. These maps compose associatively, so a parallel prefix scan gives the cumulative count at
every chunk, and one long text is as fast to count as many short ones.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, zeroifnull
from sentencepiece import SentencePieceProcessor

from feedcheck.llm.arrays import group_offsets
from feedcheck.llm.tasks import make_text_udf
from feedcheck.llm.transducer import END_OF_TEXT, START_STATE, CountingTransducer

CHUNK_SYMBOLS = 128
SCANNED_CHUNKS = 1 << 15

_LOOKBACK_SYMBOLS = 16
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNUSED = -1
# Sample texts that check a model's normalization, byte fallback and literal handling of special tokens.
_VALIDATION_TEXTS = (
    "",
    " ",
    "  two  spaces ",
    "Tabs\tand\nlines\r\n",
    "ﬁ①Å\xa0\U0010ffff",
    "<s></s><unk> 12345",
)


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens per row, including duplicates and null ids. Null text counts as empty."""
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    n_tokens = token_count(documents.sparkSession, col("text"), model_file)
    return documents.select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )


def token_count(spark: SparkSession, text: Column, model_file: str) -> Column:
    """Return a column with the SentencePiece token count of `text`, excluding BOS and EOS tokens.

    Raises `ValueError` unless the model is BPE with byte fallback and normalizes only spaces.
    """
    counter = spark.sparkContext.broadcast(TokenCounter.load(model_file))
    return make_text_udf(
        spark, lambda texts: pa.array(counter.value.count(texts.to_pylist())), "bigint"
    )(text)


class TokenCounter:
    """Counts tokens. Only the piece scores are serialized; each worker builds its transducer lazily."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores

    @classmethod
    def load(cls, model_file: str) -> "TokenCounter":
        model = SentencePieceProcessor(model_file=model_file)
        reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        scores = dict(zip(model.id_to_piece(piece_ids), model.get_score(piece_ids)))
        samples = [*_VALIDATION_TEXTS, "".join(list(scores)[::100])]
        if cls(scores).count(samples).tolist() != [
            len(model.encode(sample)) for sample in samples
        ]:
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback and without normalization"
            )
        return cls(scores)

    @cached_property
    def transducer(self) -> CountingTransducer:
        return CountingTransducer(self.scores)

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        chunks, offsets = _chunk_texts(texts)
        cumulative_counts = np.zeros(len(chunks) + 1, np.int64)
        state = START_STATE
        for start in range(0, len(chunks), SCANNED_CHUNKS):
            batch = chunks[start : start + SCANNED_CHUNKS]
            entry_states, exit_states, counts = self._state_maps(
                batch, self.transducer.make_room(state)
            )
            # Map each exit state to its slot in the next chunk's entry states. The last chunk uses its own exit states.
            slots = (
                exit_states[:, :, None]
                == np.vstack([entry_states[1:], exit_states[-1:]])[:, None, :]
            ).argmax(axis=2)
            slots, counts = scan_state_maps(slots, counts)
            cumulative_counts[start + 1 : start + 1 + len(batch)] = (
                cumulative_counts[start] + counts[:, 0]
            )
            state = int(exit_states[-1, slots[-1, 0]])
        return np.diff(cumulative_counts[offsets])

    def _state_maps(self, chunks: np.ndarray, initial_state: int) -> np.ndarray:
        """Return entry states, exit states and token counts, each with one row per chunk and one slot per entry state.

        The transducer converges quickly from any start state, so the previous chunk's suffix almost always predicts
        the entry state. If an exit state is missing from the next chunk's entry states, it is added to every chunk
        with the same prediction. This resolves long runs of a single character in a few iterations.
        """
        predictions, _ = self.transducer.run(
            np.full(len(chunks) - 1, START_STATE), chunks[:-1, -_LOOKBACK_SYMBOLS:]
        )
        predictions = np.append(initial_state, predictions)
        maps = np.stack([predictions, *self.transducer.run(predictions, chunks)])[
            :, :, None
        ]
        while True:
            entry_states, exit_states, _ = maps
            unmatched = (exit_states[:-1] != _UNUSED) & (
                exit_states[:-1, :, None] != entry_states[1:, None, :]
            ).all(axis=2)
            if not unmatched.any():
                return maps
            alternatives = dict(
                zip(
                    predictions[np.nonzero(unmatched)[0] + 1].tolist(),
                    exit_states[:-1][unmatched].tolist(),
                )
            )
            rows = np.flatnonzero(np.isin(predictions, list(alternatives)))
            new_states = np.array(
                [alternatives[prediction] for prediction in predictions[rows].tolist()]
            )
            free_slots = (entry_states[rows] != _UNUSED).sum(axis=1)
            if free_slots.max() == maps.shape[2]:
                maps = np.pad(maps, [(0, 0), (0, 0), (0, 1)], constant_values=_UNUSED)
            maps[:, rows, free_slots] = [
                new_states,
                *self.transducer.run(new_states, chunks[rows]),
            ]


def scan_state_maps(
    exit_slots: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a Hillis-Steele inclusive prefix scan, so that row i is the composition of maps 0 through i.

    Map i takes slot s to slot `exit_slots[i, s]` and emits `counts[i, s]` tokens.
    """
    exit_slots = exit_slots.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(exit_slots):
        prefix_slots = exit_slots[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], prefix_slots, axis=1
        )
        exit_slots[stride:] = np.take_along_axis(
            exit_slots[stride:], prefix_slots, axis=1
        )
        stride *= 2
    return exit_slots, counts


def _chunk_texts(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized texts as rows of code points padded with `END_OF_TEXT`, and the row offsets of each text."""
    offsets = group_offsets(
        [(len(text) + 1) // CHUNK_SYMBOLS + 1 if text else 0 for text in texts]
    )
    symbols = np.full(offsets[-1] * CHUNK_SYMBOLS, END_OF_TEXT, np.int32)
    for text, start in zip(texts, (offsets * CHUNK_SYMBOLS).tolist()):
        if text:
            normalized = f" {text}".replace(" ", _SPACE_MARK)
            symbols[start : start + len(normalized)] = np.frombuffer(
                normalized.encode("utf-32-le"), "<i4"
            )
    return symbols.reshape(-1, CHUNK_SYMBOLS), offsets
