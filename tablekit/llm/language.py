"""The language of texts, from a small recurrent network over their bytes.

The network reads a window of bytes in both directions with gated recurrent units and gives every
byte a probability for each language. A document's probabilities are the means over all its bytes.
Arrays hold features in rows and windows in columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tablekit.llm.arrow import ranges, slices, text_column

#: Bytes that the network reads at once, and features of each direction.
WINDOW, HIDDEN = 64, 8
#: Labelled passages that it learns from, for each language, and their length in characters.
PASSAGES, PASSAGE = 400, 512
#: Steps of the training, and windows in each.
STEPS, BATCH = 200, 256
#: How far a score must lie above a guess, on the way to certainty, for a text to count as told.
MARGIN = 0.05
#: Answer for texts without a letter.
UNKNOWN = "und"


def _unit(rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Weights of one direction: ``x`` for the byte, ``h`` for the state before; by gate."""
    return {
        "x": rng.normal(0, 0.3, (3 * HIDDEN, 256)).astype(np.float32),
        "h": rng.normal(0, 0.3, (3 * HIDDEN, HIDDEN)).astype(np.float32),
    }


def _forward(unit: dict, codes: np.ndarray, kept: list | None = None) -> np.ndarray:
    """States after each byte (time, feature, window); ``kept`` gets what the way back needs.

    The first two gates are halved tangents, which are logistic functions of twice the weights.
    """
    time, width = codes.shape
    states = np.empty((time + 1, HIDDEN, width), np.float32)
    states[0] = 0
    for t in range(time):
        before = states[t]
        fromx, fromh = unit["x"][:, codes[t]], unit["h"] @ before
        gates = np.tanh(fromx[: 2 * HIDDEN] + fromh[: 2 * HIDDEN])
        gates *= 0.5
        gates += 0.5
        keep, reset = gates[:HIDDEN], gates[HIDDEN:]
        new = np.tanh(fromx[2 * HIDDEN :] + reset * fromh[2 * HIDDEN :])
        states[t + 1] = new + keep * (before - new)
        if kept is not None:
            kept.append((keep, reset, new, fromh[2 * HIDDEN :]))
    return states


def _backward(unit: dict, codes: np.ndarray, states: np.ndarray, kept: list, slope: np.ndarray) -> dict:
    """Gradients of a direction's weights, back through time; ``slope`` is that of each state."""
    grad = {k: np.zeros_like(v) for k, v in unit.items()}
    later = np.zeros_like(states[0])
    for t in range(len(codes) - 1, -1, -1):
        keep, reset, new, fromh = kept[t]
        here = later + slope[t]
        d_new = here * (1 - keep) * (1 - new * new)
        d_keep = here * (states[t] - new) * keep * (1 - keep) * 2
        d_reset = d_new * fromh * reset * (1 - reset) * 2
        for_h = np.concatenate([d_keep, d_reset, d_new * reset])
        grad["h"] += for_h @ states[t].T
        chosen = np.zeros((256, len(codes[t])), np.float32)
        chosen[codes[t], np.arange(len(codes[t]))] = 1
        grad["x"] += np.concatenate([d_keep, d_reset, d_new]) @ chosen.T
        later = here * keep + unit["h"].T @ for_h
    return grad


class LanguageModel:
    """Probabilities of languages for every byte of a text."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.units = [_unit(rng), _unit(rng)]
        self.out = rng.normal(0, 0.3, (len(languages), 2 * HIDDEN + 1)).astype(np.float32)

    def _odds(self, onward: np.ndarray, back: np.ndarray) -> np.ndarray:
        """Probabilities (time, language, window) from the states of both directions."""
        scores = self.out[:, :HIDDEN] @ onward[1:]
        scores += self.out[:, HIDDEN:-1] @ back[:0:-1]
        scores += self.out[:, -1:]
        np.exp(np.clip(scores, -30, 30, out=scores), out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def train(self, codes: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        """Fits the weights to windows of bytes (window, time) and their languages."""
        rng = np.random.default_rng(seed)
        weights = [w for unit in self.units for w in unit.values()] + [self.out]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            chosen = rng.integers(0, len(codes), BATCH)
            batch = np.ascontiguousarray(codes[chosen].T)
            ways, kept = (batch, batch[::-1]), ([], [])
            states = [_forward(*way) for way in zip(self.units, ways, kept)]
            odds = self._odds(*states)
            odds[:, labels[chosen], np.arange(BATCH)] -= 1
            odds /= odds.shape[0] * BATCH
            slope = self.out.T @ odds
            slopes = (slope[:, :HIDDEN], slope[::-1, HIDDEN:-1])
            grads = [g for x in zip(self.units, ways, states, kept, slopes) for g in _backward(*x).values()]
            ones = np.ones((WINDOW, 1, BATCH), np.float32)
            inputs = np.concatenate([states[0][1:], states[1][:0:-1], ones], axis=1)
            grads.append(np.einsum("tlw,tfw->lf", odds, inputs, optimize=True))
            rate = 0.02 * (1 - step / (STEPS + 1))
            for weight, grad, a, b in zip(weights, grads, first, second):  # Adam
                a += 0.1 * (grad - a)
                b += 0.01 * (grad * grad - b)
                weight -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of the likeliest language of each text, and its mean probability."""
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        windows = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(sizes)), windows)
        within = ranges(np.zeros(len(sizes), np.int64), windows) * WINDOW
        starts = within + (np.cumsum(sizes) - sizes)[text]
        lengths = np.minimum(WINDOW, sizes[text] - within)
        pooled = np.zeros((len(sizes), len(self.languages)))
        for first in range(0, len(text), 2048):
            part = slice(first, first + 2048)
            place = np.arange(WINDOW)[:, None]
            inside = place < lengths[part]
            codes = data[np.minimum(starts[part] + place, len(data) - 1)]
            codes[~inside] = 0
            odds = self._odds(_forward(self.units[0], codes), _forward(self.units[1], codes[::-1]))
            odds = np.einsum("tlw,tw->wl", odds, inside.astype(np.float32))
            np.add.at(pooled, text[part], odds)
        pooled /= np.maximum(sizes, 1)[:, None]
        return pooled.argmax(axis=1), pooled.max(axis=1)


def _windows(passages: list[tuple[str, str]], languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Training windows of the passages' bytes, and the numbers of their languages."""
    codes, labels = [], []
    for language, passage in passages:
        data = np.frombuffer(passage.encode(), np.uint8)
        whole = np.resize(data, max(1, len(data) // WINDOW) * WINDOW).reshape(-1, WINDOW)
        codes.append(whole)
        labels += [languages.index(language)] * len(whole)
    return np.concatenate(codes), np.array(labels)


def fit_language_model(labelled: DataFrame, text_column_name: str = "text", language_column: str = "lang") -> LanguageModel | None:
    """Trains a model on at most ``PASSAGES`` passages of each language, whatever the table's size.

    The texts with the lowest hashes are chosen, one passage from each; copies of a text count once.
    So every language has a passage, even if it has few texts with many copies. Rows without a
    language or without text are left out; None if no row remains.
    """
    text, language = F.col(text_column_name), F.col(language_column)
    rows = labelled.where(language.isNotNull() & (F.length(text) > 0))
    draw = F.xxhash64(text)
    distinct = rows.groupBy(language.alias("lang")).agg(F.approx_count_distinct(draw).alias("n"))
    counts = {row.lang: row.n for row in distinct.collect()}
    if not counts:
        return None
    # About twice as many texts as needed are read, so that an estimated count is enough.
    space = 1 << 20
    share = F.lit(0)
    for name, n in counts.items():
        share = F.when(language == name, min(space, 2 * space * PASSAGES // n + 1)).otherwise(share)
    begin = F.pmod(F.shiftright(draw, 20), F.greatest(F.length(text) - PASSAGE, F.lit(1)))
    passage = F.substring(text, begin.cast("int") + 1, F.lit(PASSAGE))
    order = F.pmod(draw, F.lit(space))
    sample = (
        rows.where(order < share)
        .select(language.alias("lang"), passage.alias("passage"), order.alias("order"), draw.alias("draw"))
        .distinct()
    )
    by_language: dict[str, list] = {}
    for row in sorted(sample.collect(), key=lambda row: (row.order, row.draw, row.passage)):
        by_language.setdefault(row.lang, []).append((row.lang, row.passage))
    languages = sorted(by_language)
    model = LanguageModel(languages)
    model.train(*_windows([x for rows in by_language.values() for x in rows[:PASSAGES]], languages))
    return model


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    Texts that are null or have no letter get ``und`` with score 0, and so do all texts if there is
    no model.
    """

    @arrow_udf(StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 1 << 20):
            clean = text_column(part, "text")
            known = pc.match_substring_regex(clean, r"\pL").to_numpy(zero_copy_only=False)
            if model is None:
                known[:] = False
            found = np.full(len(clean), UNKNOWN, object)
            odds = np.zeros(len(clean))
            if known.any():
                number, odds[known] = model.predict(clean.filter(pa.array(known)))
                found[known] = np.array(model.languages, object)[number]
            names += found.tolist()
            scores += odds.clip(0, 1).tolist()
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
        )

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def predict_languages(
    documents: DataFrame, id_column: str = "doc_id", text_column_name: str = "text", language_column: str = "lang"
) -> DataFrame:
    """The language of each document, by a model that learns from four fifths of the table.

    Returns one row per document: its id, ``held_out``, ``lang_pred`` and ``score``. Only texts and
    languages of documents that are not held out are learned from, and only texts are read to
    predict. Rows without an id are held out. Repeated rows and rows without a language are
    predicted like any other. An empty table gives no rows.
    """
    model = fit_language_model(
        documents.where(~held_out(F.col(id_column))), text_column_name, language_column
    )
    found = documents.select(
        F.col(id_column),
        held_out(F.col(id_column)).alias("held_out"),
        language_of(F.col(text_column_name), model).alias("found"),
    )
    return found.select(id_column, "held_out", "found.*")


def in_known_language(
    documents: DataFrame, id_column: str = "doc_id", text_column_name: str = "text", language_column: str = "lang"
) -> DataFrame:
    """The documents whose language the model of :func:`predict_languages` can tell.

    Texts without a letter go, and so do those whose bytes look hardly more like one language than
    a guess would say. If there is no language to learn, every text with a letter stays. All columns
    are returned unchanged.
    """
    training = documents.where(~held_out(F.col(id_column)))
    model = fit_language_model(training, text_column_name, language_column)
    if model is None:
        return documents.where(F.col(text_column_name).rlike(r"\p{L}"))
    guess = 1 / len(model.languages)
    found = language_of(F.col(text_column_name), model)
    told = (found["lang_pred"] != UNKNOWN) & (found["score"] >= guess + MARGIN * (1 - guess))
    return documents.where(told)


def run_predict_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document."""
    return predict_languages(spark.read.parquet(f"{tables}/documents.parquet"))
