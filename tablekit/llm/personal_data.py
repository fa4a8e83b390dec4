"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the usual forms. A small network adds forms that they miss, such as phone numbers
without a country code or ``name (at) host.example``. It learns from the spans that the patterns find,
rewritten in such forms; whatever else may be personal data is cut out of the texts that it learns from.
It reads windows of characters with long short-term memory in both directions, and a conditional
random field picks the best sequence of labels. Windows overlap, and each character gets its label
from the window in whose middle it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.arrow import slices, text_column

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

#: Characters of a window, and features of each direction.
WINDOW, HIDDEN = 64, 12
#: Documents whose spans are learned from, about, whatever the table's size.
SAMPLE = 8000
STEPS, BATCH = 200, 64

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WRITTEN_AT = re.compile(r"[A-Za-z0-9._%+-]+ ?[(\[]at[)\]] ?[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Long numbers, which may be personal data in an unknown form, unless they hold a date.
_LONG_NUMBER = re.compile(r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){7,}")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}")
#: Every span that the network may add holds one of these.
_SIGN = re.compile(r"[0-9@]|[(\[]at[)\]]")


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _is_card(text: str) -> bool:
    """12 to 19 digits with a right check digit."""
    digits = _digits(text)
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and (sum(doubled) + sum(digits[::-2])) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in text.split("."))


def base_spans(text: str) -> list[Span]:
    """The spans of the fixed patterns, by start and then in the order of ``KINDS``."""
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        if host:
            found.append(("email", start, host.end()))
            free = host.end()
        at = text.find("@", max(at + 1, free))
    for kind, pattern, fits in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, lambda number: 9 <= len(_digits(number)) <= 15),
    ):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if fits(m[0])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _plausible(kind: str, text: str) -> bool:
    """Whether a span of the network looks like its kind; it has no say in check digits."""
    if kind == "email":
        return bool(_WRITTEN_AT.fullmatch(text))
    if kind == "ip":
        return bool(_IP.fullmatch(text)) and _is_ip(text)
    if kind == "card":
        return _is_card(text)
    return 9 <= len(_digits(text)) <= 15 and not re.search(r"[^0-9 ().+-]", text) and bool(re.search(r"[0-9][ ().-]", text))


def _codes(text: str) -> np.ndarray:
    """ASCII codes of characters, 127 for all others."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), 127).astype(np.uint8)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


class SpanModel:
    """Labels of characters: 0 for none, or the place of a kind in ``KINDS`` plus 1."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.2, shape).astype(np.float32)

        labels = len(KINDS) + 1
        # For each direction: weights of the character and of the state; then labels, transitions.
        self.weights = [weights(4 * HIDDEN, 128), weights(4 * HIDDEN, HIDDEN)]
        self.weights += [weights(4 * HIDDEN, 128), weights(4 * HIDDEN, HIDDEN)]
        self.weights += [weights(labels, 2 * HIDDEN + 1), weights(labels, labels)]

    @staticmethod
    def _read(chars: np.ndarray, state: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each character (time, feature, window), and what the way back needs."""
        states = np.zeros((len(codes) + 1, HIDDEN, codes.shape[1]), np.float32)
        cell, kept = states[0], []
        for t, code in enumerate(codes):
            gates = chars[:, code] + state @ states[t]
            gates[: 3 * HIDDEN] = 1 / (1 + np.exp(-gates[: 3 * HIDDEN]))
            gates[3 * HIDDEN :] = np.tanh(gates[3 * HIDDEN :])
            into, keep, out, new = gates.reshape(4, HIDDEN, -1)
            before, cell = cell, keep * cell + into * new
            shown = np.tanh(cell)
            states[t + 1] = out * shown
            kept.append((into, keep, out, new, before, shown))
        return states, kept

    @staticmethod
    def _read_back(state: np.ndarray, codes: np.ndarray, states: np.ndarray, kept: list, slope: np.ndarray) -> list:
        """Gradients of a direction's weights, back through time."""
        by_char = np.zeros((4 * HIDDEN, 128), np.float32)
        by_state = np.zeros_like(state)
        later, cell = np.zeros_like(states[0]), np.zeros_like(states[0])
        for t in range(len(codes) - 1, -1, -1):
            into, keep, out, new, before, shown = kept[t]
            here = slope[t] + later
            cell = cell + here * out * (1 - shown * shown)
            gates = np.concatenate(
                [
                    cell * new * into * (1 - into),
                    cell * before * keep * (1 - keep),
                    here * shown * out * (1 - out),
                    cell * into * (1 - new * new),
                ]
            )
            cell = cell * keep
            by_state += gates @ states[t].T
            by_char += gates @ (codes[t][:, None] == np.arange(128)).astype(np.float32)
            later = state.T @ gates
        return [by_char, by_state]

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        passes = [self._read(*self.weights[:2], codes), self._read(*self.weights[2:4], codes[::-1])]
        ones = np.ones((len(codes), 1, codes.shape[1]), np.float32)
        inputs = np.concatenate([passes[0][0][1:], passes[1][0][:0:-1], ones], axis=1)
        return self.weights[4] @ inputs, inputs, passes

    def train(self, codes: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        """Fits the weights to windows of characters and their labels (window, time)."""
        rng = np.random.default_rng(seed)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        every = np.arange(BATCH)
        for step in range(1, STEPS + 1):
            chosen = rng.integers(0, len(codes), BATCH)
            batch, truth = codes[chosen].T, labels[chosen].T
            scores, inputs, passes = self._scores(batch)
            moves = self.weights[5][:, :, None]
            # Chances of labels and of moves between them, over all sequences of labels.
            ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
            ahead[0] = scores[0]
            for t in range(1, WINDOW):
                ahead[t] = _log_sum(ahead[t - 1][:, None] + moves, 0) + scores[t]
                back = WINDOW - 1 - t
                behind[back] = _log_sum(moves + (behind[back + 1] + scores[back + 1])[None], 1)
            total = _log_sum(ahead[-1], 0)
            slope = np.exp(ahead + behind - total)
            slope[np.arange(WINDOW)[:, None], truth, every] -= 1
            pairs = np.exp(ahead[:-1, :, None] + moves + (behind + scores)[1:, None] - total)
            by_move = pairs.sum(axis=(0, 3))
            np.subtract.at(by_move, (truth[:-1], truth[1:]), 1)
            slope /= BATCH
            to_states = self.weights[4].T @ slope
            ways = ((batch, to_states[:, :HIDDEN]), (batch[::-1], to_states[::-1, HIDDEN:-1]))
            grads = []
            for number, ((way, part), (states, kept)) in enumerate(zip(ways, passes)):
                grads += self._read_back(self.weights[2 * number + 1], way, states, kept, part)
            grads += [np.einsum("tlw,tfw->lf", slope, inputs, optimize=True), by_move / BATCH]
            rate = 0.03 * (1 - step / (STEPS + 1))
            for weight, grad, a, b in zip(self.weights, grads, first, second):  # Adam
                a += 0.1 * (grad - a)
                b += 0.01 * (grad * grad - b)
                weight -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)

    def label(self, codes: np.ndarray) -> np.ndarray:
        """The best labels of windows of characters (window, time)."""
        scores, moves = self._scores(codes.T)[0], self.weights[5][:, :, None]
        best, came = scores[0], []
        for score in scores[1:]:
            ways = best[:, None] + moves
            came.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        labels = [best.argmax(axis=0)]
        for ways in reversed(came):
            labels.append(ways[labels[-1], np.arange(len(codes))])
        return np.array(labels[::-1]).T


def _windows(text: str) -> list[int]:
    """Starts of the windows that can hold a span; they overlap by half."""
    half = WINDOW // 2
    places = {m.start() // half for m in _SIGN.finditer(text)}
    return sorted({(place + step) * half - half // 2 for place in places for step in (-1, 0, 1) if place + step >= 0})


def _window_codes(text: str, starts: list[int]) -> np.ndarray:
    """Codes of windows, with spaces beyond the ends of the text."""
    parts = (" " * max(0, -s) + text[max(0, s) : s + WINDOW] for s in starts)
    return np.stack([_codes(part.ljust(WINDOW)) for part in parts])


def added_spans(texts: list[str], base: list[list[Span]], model: SpanModel) -> list[list[Span]]:
    """The spans of the network that don't touch a base span, for each text."""
    starts = [_windows(text) for text in texts]
    flat = [(number, start) for number, own in enumerate(starts) for start in own]
    found: list[list[Span]] = [[] for _ in texts]
    middle = WINDOW // 4
    labels: dict[int, dict[int, int]] = {}
    for first in range(0, len(flat), 1024):
        part = flat[first : first + 1024]
        codes = np.concatenate([_window_codes(texts[n], [s]) for n, s in part])
        best = model.label(codes)[:, middle:-middle]
        for row, place in zip(*np.nonzero(best)):
            number, start = part[row]
            labels.setdefault(number, {})[start + middle + int(place)] = int(best[row, place])
    for number, own in labels.items():
        text, taken = texts[number], base[number]
        places = sorted(own)
        cuts = [k for k in range(1, len(places)) if places[k] != places[k - 1] + 1 or own[places[k]] != own[places[k - 1]]]
        for a, b in zip([0, *cuts], [*cuts, len(places)]):
            start, end, kind = places[a], min(places[b - 1] + 1, len(text)), KINDS[own[places[a]] - 1]
            # The whole address or number around the labelled characters.
            form = {"email": _WRITTEN_AT, "ip": _IP}.get(kind, _LONG_NUMBER)
            around = (m.span() for m in form.finditer(text, max(0, start - WINDOW), end + WINDOW))
            start, end = next(((a, b) for a, b in around if a < end and start < b), (start, start))
            if _plausible(kind, text[start:end]) and all(end <= x[1] or start >= x[2] for x in taken):
                found[number].append((kind, start, end))
    return found


def _rewritten(kind: str, own: str, form: int) -> str:
    """An e-mail address or phone number in a form that no pattern finds."""
    if kind == "email":
        return own.replace("@", (" (at) ", "[at]", "(at)", " [at] ")[form % 4])
    if kind != "phone":
        return own
    national = re.sub(r"^\+[0-9]+[ .-]*", "", own)
    if form % 4 == 0 and len(_digits(national)) >= 9:
        return national
    digits = "".join(map(str, _digits(own)))[-(9 + form % 2) :]
    groups = [digits[:3], digits[3:6], digits[6:]]
    return "({}) {}-{}".format(*groups) if form % 4 == 1 else (" ", ".", "-")[form // 4 % 3].join(groups)


def _lesson(text: str, form: int | None) -> tuple[str, list[Span]]:
    """A text without doubtful parts and its spans, rewritten in one of the forms or as they are."""
    spans = base_spans(text)
    doubtful = [m.span() for m in _WRITTEN_AT.finditer(text)]
    doubtful += [m.span() for m in _LONG_NUMBER.finditer(text) if not _DATE.search(m[0])]
    parts = [("", a, b) for a, b in doubtful if all(b <= start or a >= end for _, start, end in spans)]
    done, place, moved = "", 0, []
    for kind, start, end in sorted(spans + parts, key=lambda part: part[1]):
        if start < place:
            continue
        done, place = done + text[place:start], end
        if kind:
            own = text[start:end] if form is None else _rewritten(kind, text[start:end], form)
            moved.append((kind, len(done), len(done) + len(own)))
            done += own
    return done + text[place:], moved


def fit_span_model(documents: DataFrame, text_column_name: str = "text") -> SpanModel | None:
    """Trains a model on windows of about ``SAMPLE`` documents, chosen by a hash of their texts.

    None if they hold no span.
    """
    count, space = documents.count(), 1 << 30
    text = F.col(text_column_name)
    draw = F.pmod(F.xxhash64(F.substring(text, 1, 200), F.length(text)), F.lit(space))
    share = min(space, space * SAMPLE // max(count, 1))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in text_column(batch, "text").to_pylist():
                around = [(m[1] - 150, m[1] + 150) for m in base_spans(text)[:3]]
                digit = re.search(r"[0-9]", text)
                around += [(digit.start() - 100, digit.start() + 100)] if digit else []
                rows += [text[max(0, a) : b] for a, b in around]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string())], ["passage"])

    sample = documents.where(draw < share).select(text.alias("text")).mapInArrow(windows, "passage string")
    passages = sorted(row.passage for row in sample.distinct().collect())
    codes, labels = [], []
    lessons = [_lesson(passage, form) for turn, passage in enumerate(passages) for form in (None, 2 * turn, 2 * turn + 1)]
    for passage, spans in lessons:
        label = np.zeros(len(passage) + 3 * WINDOW, np.int64)
        for kind, start, end in spans:
            label[WINDOW + start : WINDOW + end] = KINDS.index(kind) + 1
        for start in _windows(passage):
            codes.append(_window_codes(passage, [start])[0])
            labels.append(label[WINDOW + start : 2 * WINDOW + start])
    if not any(label.any() for label in labels):
        return None
    model = SpanModel()
    model.train(np.stack(codes), np.stack(labels))
    return model


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """The personal data in each whole text.

    Returns one row per document: its id, ``base`` (spans of the patterns) and ``spans`` (with those
    that the network adds), as arrays of ``kind``, ``start`` and ``end`` in characters. Null and empty
    texts have none. Repeated rows are searched like any other. An empty table gives no rows.
    """
    model = fit_span_model(documents, text_column_name)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    ddl = "array<struct<kind: string, start: long, end: long>>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                texts = text_column(part, "text").to_pylist()
                base = [base_spans(text) for text in texts]
                more = added_spans(texts, base, model) if model else [[]] * len(texts)
                every = [sorted(a + b, key=lambda s: (s[1], KINDS.index(s[0]))) for a, b in zip(base, more)]
                rows = [[[dict(zip(("kind", "start", "end"), s)) for s in own] for own in x] for x in (base, every)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(x, span) for x in rows)], ["doc_id", "base", "spans"]
                )

    return documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column_name).alias("text")
    ).mapInArrow(search, f"doc_id long, base {ddl}, spans {ddl}")


def run_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Numbers of spans by kind, a digest of the patterns' spans, and all spans as text."""
    found = personal_data(spark.read.parquet(f"{tables}/documents.parquet"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(listed("base"), 256).alias("base_sha256")
    return found.select("doc_id", *map(number, KINDS), digest, listed("spans").alias("spans"))
