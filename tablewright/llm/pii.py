"""Personal data in texts: known patterns, and what a character tagger finds beside them.

The tagger is a bidirectional LSTM over characters with a CRF on top, trained in numpy on
labelled spans: those of the known patterns, and made-up addresses and numbers in forms that no
pattern covers, such as "anna at example dot com" or a phone number without its country.  It
reads overlapping windows around digits and at-signs, written out or not, which every kind of
span holds; a character's label comes from the window in which it lies most centrally.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96
STRIDE = 48
MARGIN = 24
HIDDEN = 16
EPOCHS = 12
# Documents that the tagger is fitted on, at most, and windows of them.
MAX_SAMPLE = 2000
MAX_WINDOWS = 1500
_BATCH = 64
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
# A run of digits that fails from its start fails from within, so only starts are tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]+|[\[({]at[\])}]|\bat [A-Za-z0-9-]+ dot\b", re.I)
_SPELT_EMAIL = re.compile(r"[\w.%+-]+ ?(?:@|[\[({]at[\])}]| at ) ?[\w-]+(?: ?(?:\.|[\[({]dot[\])}]| dot ) ?[\w-]+)+", re.I)
# Groups of digits that are no date: a phone number as written within its country.
_LOCAL_PHONE = re.compile(r"(?!(?:19|20)[0-9]{2}[.-][0-9]{2}[.-])\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,6}){1,4}")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the known patterns, by kind, then start."""
    out, last = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            out.append((0, start, m.end()))
            last = m.end()
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(int(p[-9:]) <= 255 and len(p.lstrip("0")) < 4
                                                              for p in m[0].split("."))]
    out += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and _luhn(digits(m))]
    out += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return out


_CODES = np.full(128, 1)
for _i, _c in enumerate(string.ascii_lowercase + string.punctuation + " \n", 4):
    _CODES[ord(_c)] = _CODES[ord(_c.upper())] = _i
_CODES[[ord(d) for d in string.digits]] = 2
SYMBOLS = int(_CODES.max()) + 1


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(points < 128, _CODES[np.minimum(points, 127)], 3)


def windows_of(text: str) -> list[tuple[int, int]]:
    """Overlapping windows that cover every digit and at-sign with a margin."""
    areas: list[list[int]] = []
    for m in _TRIGGER.finditer(text):
        a, b = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if areas and a <= areas[-1][1]:
            areas[-1][1] = b
        else:
            areas.append([a, b])
    return [(at, min(at + WINDOW, b)) for a, b in areas for at in range(a, max(a + 1, b - WINDOW + STRIDE), STRIDE)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Tagger:
    """BiLSTM-CRF: parameters ``p``, training by Adam, and Viterbi decoding."""

    def __init__(self, seed: int = 0):
        rng, k = np.random.default_rng(seed), len(KINDS) + 1
        draw = lambda *shape: rng.normal(0, 0.3, shape)
        self.p = {"out": draw(2 * HIDDEN, k), "bias": np.zeros(k), "step": np.zeros((k, k))}
        for side in "lr":
            # A one-hot character times a matrix is a row of it, so embedding and gates are one table.
            self.p |= {f"x{side}": draw(SYMBOLS, 4 * HIDDEN), f"h{side}": draw(HIDDEN, 4 * HIDDEN)}

    def _lstm(self, codes: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        h = c = np.zeros((codes.shape[1], HIDDEN))
        out, steps = [], []
        for x in codes:
            gates = self.p[f"x{side}"][x] + h @ self.p[f"h{side}"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN: (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            steps.append((x, h, c, i, f, o, g))
            c = f * c + i * g
            h = o * np.tanh(c)
            out.append(h)
        return np.stack(out), steps

    def _lstm_back(self, steps: list, up: np.ndarray, side: str, grad: dict) -> None:
        dh = dc = 0.0
        table, square = np.zeros_like(self.p[f"x{side}"]), np.zeros_like(self.p[f"h{side}"])
        for (x, h, c, i, f, o, g), d in zip(reversed(steps), up[::-1]):
            now = np.tanh(f * c + i * g)
            d = d + dh
            dc = dc + d * o * (1 - now ** 2)
            gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), d * now * o * (1 - o),
                                    dc * i * (1 - g ** 2)], axis=1)
            np.add.at(table, x, gates)
            square += h.T @ gates
            dh, dc = gates @ self.p[f"h{side}"].T, dc * f
        grad |= {f"x{side}": table, f"h{side}": square}

    def scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Label scores (time, window, label) of codes (time, window)."""
        left, a = self._lstm(codes, "l")
        right, b = self._lstm(codes[::-1], "r")
        both = np.concatenate([left, right[::-1]], axis=2)
        return both @ self.p["out"] + self.p["bias"], both, [a, b]

    def gradient(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the labels and its gradient."""
        scores, both, (a, b) = self.scores(codes)
        step, n = self.p["step"], codes.shape[1]
        add = lambda x, axis: np.log(np.exp(x - (top := x.max(axis, keepdims=True))).sum(axis)) + top.squeeze(axis)
        ahead, back = [scores[0]], [np.zeros_like(scores[0])]
        for s in scores[1:]:
            ahead.append(s + add(ahead[-1][:, :, None] + step, 1))
        for s in scores[:0:-1]:
            back.append(add(step + (s + back[-1])[:, None], 2))
        ahead, back = np.stack(ahead), np.stack(back[::-1])
        total = add(ahead[-1], 1)
        given = np.eye(step.shape[0])[labels]
        error = (np.exp(ahead + back - total[None, :, None]) - given) / n
        pairs = np.exp(ahead[:-1, :, :, None] + step + (scores[1:] + back[1:])[:, :, None] - total[None, :, None, None])
        moves = np.einsum("tbi,tbj->ij", given[:-1], given[1:])
        loss = float((total - (scores * given).sum((0, 2)) - step[labels[:-1], labels[1:]].sum(0)).mean())
        grad = {"step": (pairs.sum((0, 1)) - moves) / n, "bias": error.sum((0, 1)),
                "out": np.einsum("tbh,tbk->hk", both, error)}
        up = error @ self.p["out"].T
        self._lstm_back(a, up[:, :, :HIDDEN], "l", grad)
        self._lstm_back(b, up[::-1, :, HIDDEN:], "r", grad)
        return loss, grad

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.02) -> Tagger:
        """Train on windows (window, time) of codes and labels."""
        rng, turn = np.random.default_rng(1), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for at in range(0, len(order), _BATCH):
                rows, turn = order[at: at + _BATCH], turn + 1
                _, grad = self.gradient(codes[rows].T, labels[rows].T)
                for k, (m, v) in moments.items():
                    m += 0.1 * (grad[k] - m)
                    v += 0.01 * (grad[k] ** 2 - v)
                    self.p[k] -= rate * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.99 ** turn)) + 1e-8)
        return self

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest labels (window, time) of codes (window, time)."""
        scores = self.scores(codes.T)[0]
        best, came = scores[0], []
        for s in scores[1:]:
            ways = best[:, :, None] + self.p["step"]
            came.append(ways.argmax(1))
            best = s + ways.max(1)
        label = best.argmax(1)
        path = [label]
        for way in reversed(came):
            label = way[np.arange(len(label)), label]
            path.append(label)
        return np.stack(path[::-1], axis=1)


def _padded(text: np.ndarray, places: list[tuple[int, int]]) -> np.ndarray:
    out = np.zeros((len(places), WINDOW), np.int64)
    for row, (a, b) in zip(out, places):
        row[: b - a] = text[a:b]
    return out


def train(texts: list[str], spans: list[list[tuple[int, int, int]]], epochs: int = EPOCHS) -> Tagger:
    """A tagger fitted on texts with labelled spans (kind, start, end)."""
    codes, labels = [], []
    for text, found in zip(texts, spans):
        marks = np.zeros(len(text), np.int64)
        for kind, a, b in found:
            marks[a:b] = kind + 1
        places = windows_of(text)
        codes.append(_padded(_codes(text), places))
        labels.append(_padded(marks, places))
    none = np.zeros((0, WINDOW), np.int64)
    return Tagger().fit(np.concatenate([none, *codes]), np.concatenate([none, *labels]), epochs)


def _whole_words(text: str, a: int, b: int, free: int) -> tuple[int, int]:
    """A span without the places before ``free``, widened to the words it begins and ends in."""
    a = max(a, free)
    if a < b:
        while a > free and text[a] in _LOCAL and text[a - 1] in _LOCAL:
            a -= 1
        while b < len(text) and text[b - 1].isalnum() and text[b].isalnum():
            b += 1
    return a, b


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """(kind, start, end) of what the tagger finds in each text."""
    places = [(i, a, b) for i, t in enumerate(texts) for a, b in windows_of(t)]
    codes = {i: _codes(texts[i]) for i, _, _ in places}
    central: dict[int, dict[int, tuple[int, int]]] = {}
    for at in range(0, len(places), 512):
        part = places[at: at + 512]
        labels = tagger.decode(np.concatenate([_padded(codes[i], [(a, b)]) for i, a, b in part]))
        for (i, a, b), row in zip(part, labels):
            marks = central.setdefault(i, {})
            for k in range(b - a):
                depth = min(k, b - a - 1 - k)
                if depth >= marks.get(a + k, (-1, 0))[0]:
                    marks[a + k] = (depth, int(row[k]))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for i, marks in central.items():
        start, before, last = 0, 0, -2
        for place, (_, label) in [*sorted(marks.items()), (1 << 60, (0, 0))]:
            if label != before or place != last + 1:
                if before:
                    found = texts[i][start: last + 1]
                    a = start + len(found) - len(found.lstrip())
                    a, b = _whole_words(texts[i], a, a + len(found.strip()), out[i][-1][2] if out[i] else 0)
                    if a < b:
                        out[i].append((before - 1, a, b))
                start, before = place, label
            last = place
    return out


def _plausible(kind: int, text: str) -> bool:
    """Whether a tagged text can be of its kind: card numbers have a check digit, for one."""
    digits = re.sub("[^0-9]", "", text)
    return (_SPELT_EMAIL.fullmatch(text), 4 <= len(digits) <= 12 and "." in text,
            13 <= len(digits) <= 19 and _luhn(digits),
            9 <= len(digits) <= 15 and ("+" in text or _LOCAL_PHONE.fullmatch(text)))[kind] or False


def written_out(rng: random.Random, words: list[str]) -> tuple[int, str]:
    """(kind, text): an address or phone number made up of ``words`` and digits, in a form without a pattern."""
    if rng.random() < 0.5:
        a, b = rng.choice([(" at ", " dot "), ("(at)", "."), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", ".")])
        return 0, (rng.choice(words) + rng.choice(["", ".", "_"]) + rng.choice(words) + a + rng.choice(words) + b
                   + rng.choice(["com", "org", "net", "de", "fr", "io"]))
    form = rng.choice(["(###) ###-####", "###-###-####", "### ### ####", "0## #### ####", "0### ######", "0# ## ## ## ##"])
    return 3, re.sub("#", lambda _: str(rng.randrange(10)), form)


def labelled(texts: list[str], seed: int = 0) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Each text with the spans of known patterns, and again with a made-up one put between its words."""
    rng, out = random.Random(seed), []
    for text in texts:
        out.append((text, base_spans(text)))
        words = re.findall("[A-Za-z]{2,12}", text) or ["anna"]
        kind, made = written_out(rng, words)
        gaps = [m.start() for m in re.finditer(" ", text)] or [len(text)]
        at = rng.choice(gaps)
        before, after = text[:at] + " ", " " + text[at + 1:]
        moved = len(before) + len(made)
        out.append((before + made + after, [
            *base_spans(before), (kind, len(before), moved), *((k, a + moved, b + moved) for k, a, b in base_spans(after))]))
    return out


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_sample: int = MAX_SAMPLE,
        max_windows: int = MAX_WINDOWS) -> Tagger:
    """Train on up to ``max_windows`` windows of the ``max_sample`` documents with the smallest id hashes.

    Only ids and windows reach the driver, never whole texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(0)]
            # Windows without digits teach what plain text looks like.
            found = [t[a:b] for t in texts for a, b in [*windows_of(t), (0, WINDOW)]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["part"])

    ids = docs.select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(max_sample)
    rows = docs.join(F.broadcast(ids), F.col(id_col).eqNullSafe(F.col("id")), "left_semi").select(text_col)
    parts = [r.part for r in rows.mapInArrow(run, "part string").distinct()
             .orderBy(F.xxhash64("part"), "part").limit(max_windows).collect()]
    return train(*map(list, zip(*labelled(parts)))) if parts else Tagger()


def find_pii(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans) for every row of ``docs``: arrays of (kind, start, end) by kind, then start.

    Places count code points, ends are exclusive.  ``spans`` holds all of ``base`` and what the
    tagger adds apart from it.  A null or empty text has no spans, an empty table gives no
    rows, and other columns are not read.
    """
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            base = [base_spans(t) if _TRIGGER.search(t) else [] for t in texts]
            spans = [sorted(b + [s for s in more if _plausible(s[0], t[s[1]: s[2]])
                                 and not any(s[1] < e and a < s[2] for _, a, e in b)])
                     for t, b, more in zip(texts, base, tagged_spans(texts, tagger))]
            named = lambda rows: pa.array([[dict(zip(("kind", "start", "end"), s)) for s in r] for r in rows], span)
            yield pa.RecordBatch.from_arrays([batch.column(0), named(base), named(spans)], names=["id", "base", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    spans = "array<struct<kind:int,start:int,end:int>>"
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, base {spans}, spans {spans}").withColumnRenamed("id", id_col))
