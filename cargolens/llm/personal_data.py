"""Personal data in texts: certain patterns, and what a semi-Markov random field adds to them.

Patterns find e-mail and IP addresses, card and phone numbers in their plain
forms. The random field reads the stretches between those finds that still
hold digits or a written-out "at". It scores whole candidate spans by their
shape and surroundings and picks the best cut of the stretch into spans and
plain text. It is trained on stretches around the patterns' own finds, also
with their tell-tale signs taken away: a phone number without its plus sign,
an address with [at] and [dot].
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.llm.arrow import slices

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Matches begin at the start of a number anyway; saying so keeps the search from trying every digit of a long one.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """E-mail addresses, leftmost first: from each @ back over all characters that may stand before it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield "email", start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def certain_spans(text: str) -> list[Span]:
    """All spans of the plain patterns, by kind as listed in KINDS, then by place."""
    out = list(_emails(text))
    out += [("ip", *m.span()) for m in _IP.finditer(text)
            if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return out


# ------------------------------------------------------------------ the random field

LABELS = ("text", *KINDS)
#: No span has more tokens than this; written-out addresses take four for each further part.
LONGEST, LONGEST_WRITTEN = 16, 32
#: A span has a written-out "at", or no letters and this many digits.
LEAST_DIGITS, MOST_DIGITS = 7, 19
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
_AT = re.compile(r"[\[(]\s?at\s?[\])]", re.I)
_TRIGGER = re.compile(r"[0-9]|[\[(]\s?at\s?[\])]", re.I)
_NUMBERS = re.compile(rf"(?:[^\w\n]*[0-9]){{{LEAST_DIGITS},{MOST_DIGITS}}}")
_AROUND = 40
#: Rows of numbers without a line break are read in parts of about this many characters, cut at white space.
_LONG = 2000


def _beside(character: str) -> str:
    return "none" if not character or character.isspace() else "word" if character.isalnum() else character


def _features(text: str, start: int, end: int) -> tuple[str, ...]:
    """What a whole span looks like, and what stands next to it."""
    span = text[start:end]
    digits = _NO_DIGIT.sub("", span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 20)) + "n", span))
    before = text[max(0, start - 20):start].split()
    out = ["any", f"shape {re.sub(r'[0-9]+n', 'n', shape)}", f"digits {len(digits)}", f"left {_beside(text[start - 1:start])}",
           f"right {_beside(text[end:end + 1])}", f"first {shape[0]}", f"word {before[-1].lower().strip(':.') if before else ''}"]
    if "a" not in shape:
        out.append(f"groups {shape}")
    if len(digits) >= 16:
        out.append(f"check digit {luhn(digits)}")
    if _AT.search(span):
        out.append("written at")
    return tuple(out)


@dataclass
class SpanField:
    """Weights of span features by label, and of one label following another."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)
    follows: np.ndarray = field(default_factory=lambda: np.zeros((len(LABELS), len(LABELS))))

    def lattice(self, text: str) -> tuple[list[tuple[int, int]], list[tuple[int, int, tuple[str, ...]]]]:
        """The tokens of a stretch, and its candidate spans as first token, token after the last, features."""
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        spans, longest = [], LONGEST_WRITTEN if _AT.search(text) else LONGEST
        for i, (start, _) in enumerate(tokens):
            if not (text[start].isalnum() or text[start] in "+("):
                continue
            for j in range(i + 1, min(len(tokens), i + longest) + 1):
                end = tokens[j - 1][1]
                if text[end - 1].isalnum() and (j - i <= LONGEST and _NUMBERS.fullmatch(text, start, end) or (
                        _AT.search(text, start, end) and "\n" not in text[start:end])):
                    spans.append((i, j, _features(text, start, end)))
        return tokens, spans

    def scores(self, spans: list) -> np.ndarray:
        """Score of each candidate span for each kind; label "text" is left to single tokens."""
        out = np.zeros((len(spans), len(LABELS)))
        for row, (_, _, features) in zip(out, spans, strict=True):
            for f in features:
                if f in self.weights:
                    row += self.weights[f]
        out[:, 0] = -np.inf
        return out

    def best(self, text: str) -> list[Span]:
        """The most likely cut of a stretch: its spans. Dynamic programming over token places and last labels."""
        tokens, spans = self.lattice(text)
        if not spans:
            return []
        scores, n = self.scores(spans), len(LABELS)
        value, back = np.full((len(tokens) + 1, n), -np.inf), {}
        value[0, 0] = 0
        ending, reach, come_from = _by_end(spans), np.empty((len(tokens) + 1, n)), np.empty((len(tokens) + 1, n), int)
        for j in range(len(tokens) + 1):
            if j:
                value[j, 0], back[j, 0] = reach[j - 1, 0], (j - 1, int(come_from[j - 1, 0]))
            for s in ending.get(j, ()):
                first = spans[s][0]
                total = reach[first] + scores[s]
                for label in np.flatnonzero(total > value[j]).tolist():
                    value[j, label], back[j, label] = total[label], (first, int(come_from[first, label]))
            steps = value[j][:, None] + self.follows
            reach[j], come_from[j] = steps.max(0), steps.argmax(0)
        out, at = [], (len(tokens), int(value[-1].argmax()))
        while at[0]:
            before = back[at]
            if at[1]:
                out.append((LABELS[at[1]], tokens[before[0]][0], tokens[at[0] - 1][1]))
            at = before
        return out[::-1]

    def learn(self, text: str, truth: list[Span], rate: float) -> None:
        """One gradient step on the likelihood of the true spans of a stretch."""
        tokens, spans = self.lattice(text)
        places = {(tokens[i][0], tokens[j - 1][1]): s for s, (i, j, _) in enumerate(spans)}
        right = {places[start, end]: LABELS.index(kind) for kind, start, end in truth if (start, end) in places}
        if not spans or len(right) < len(truth):
            return
        scores, n, ending = self.scores(spans), len(LABELS), _by_end(spans)
        ahead = np.full((len(tokens) + 1, n), -np.inf)
        ahead[0, 0] = 0
        for j in range(1, len(tokens) + 1):
            ahead[j, 0] = np.logaddexp.reduce(ahead[j - 1] + self.follows[:, 0])
            for s in ending.get(j, ()):
                ahead[j] = np.logaddexp(ahead[j], np.logaddexp.reduce(ahead[spans[s][0]][:, None] + self.follows) + scores[s])
        behind = np.full((len(tokens) + 1, n), -np.inf)
        behind[-1] = 0
        starting: dict[int, list[int]] = {}
        for s, (i, _, _) in enumerate(spans):
            starting.setdefault(i, []).append(s)
        expected = np.zeros((n, n))
        total = np.logaddexp.reduce(ahead[-1])
        for i in range(len(tokens) - 1, -1, -1):
            steps = [(i + 1, np.where(np.arange(n) == 0, 0.0, -np.inf))] + [(spans[s][1], scores[s]) for s in starting.get(i, ())]
            for j, own in steps:
                via = self.follows + (own + behind[j])[None, :]
                behind[i] = np.logaddexp(behind[i], np.logaddexp.reduce(via, axis=1))
                expected += np.exp(ahead[i][:, None] + via - total)
        for s, (i, j, features) in enumerate(spans):
            chance = np.exp(np.logaddexp.reduce(ahead[i][:, None] + self.follows) + scores[s] + behind[j] - total)
            step = -rate * chance
            if s in right:
                step[right[s]] += rate
            if np.abs(step).max() > 1e-5:
                for f in features:
                    self.weights[f] = self.weights.get(f, np.zeros(n)) + step
        last, at = 0, 0
        for s in sorted(right, key=lambda s: spans[s][0]):
            for _ in range(at, spans[s][0]):
                expected[last, 0] -= 1
                last = 0
            expected[last, right[s]] -= 1
            last, at = right[s], spans[s][1]
        for _ in range(at, len(tokens)):
            expected[last, 0] -= 1
            last = 0
        self.follows = self.follows - rate * expected


def _by_end(spans: list) -> dict[int, list[int]]:
    out: dict[int, list[int]] = {}
    for s, (_, j, _) in enumerate(spans):
        out.setdefault(j, []).append(s)
    return out


def stretches(text: str, taken: list[Span]) -> Iterator[tuple[int, int, int, int]]:
    """Parts of a text outside the spans ``taken`` with enough digits, or a written-out "at", close together.

    Each is given as its start and end, which may overlap with its neighbours', and the range in which
    its own finds begin, which doesn't.
    """
    free, done = [], 0
    for _, start, end in sorted(taken, key=lambda s: s[1:]):
        free.append((done, start))
        done = max(done, end)
    for left, right in [*free, (done, len(text))]:
        first, last, own = None, None, left
        for m in _TRIGGER.finditer(text, left, max(left, right)):
            if first is not None and (m.start() - last > _AROUND or "\n" in text[last:m.start()]
                                      or m.start() - first > _LONG and text[m.start() - 1].isspace()):
                yield from ((*ends, own, last) for ends in _stretch(text, first, last, left, right))
                first, own = None, last
            first, last = m.start() if first is None else first, m.end()
        if first is not None:
            yield from ((*ends, own, last) for ends in _stretch(text, first, last, left, right))


def _stretch(text: str, first: int, last: int, left: int, right: int) -> Iterator[tuple[int, int]]:
    if sum(map(str.isdecimal, text[first:last])) >= LEAST_DIGITS or _AT.search(text, first, last):
        start, end = max(left, first - _AROUND), min(right, last + _AROUND)
        while start > left and text[start - 1].isalnum():
            start -= 1
        while end < right and text[end].isalnum():
            end += 1
        yield start, end


def find_spans(text: str | None, model: SpanField) -> tuple[list[Span], list[Span]]:
    """The certain spans of a text, and all spans; both by kind, then place. Null counts as empty."""
    text = text or ""
    certain = certain_spans(text)
    added, done = [], 0
    for left, right, low, high in stretches(text, certain) if model.weights else ():
        left = max(left, done)
        for kind, start, end in model.best(text[left:right]):
            if low <= left + start < high:
                added.append((kind, left + start, left + end))
                done = left + end
    return certain, sorted([*certain, *added], key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


# ------------------------------------------------------------------ training

#: Lessons come from about this many documents, drawn from all of them.
SAMPLE, LESSONS, ROUNDS = 4000, 1200, 4


def lessons(text: str | None) -> Iterator[tuple[str, list[Span]]]:
    """Stretches with their true spans: each certain span in its surroundings, plain and disguised, and stretches without any."""
    text = text or ""
    certain = certain_spans(text)
    taken = [s[1:] for s in certain]
    for kind, start, end in certain:
        left, right = max(0, start - _AROUND), min(len(text), end + _AROUND)
        if any(a < right and left < b and (a, b) != (start, end) for a, b in taken):
            continue
        before, span, after = text[left:start], text[start:end], text[end:right]
        name, _, domain = span.partition("@")
        forms = {"email": f"{name} [at] {domain.replace('.', ' [dot] ')}", "phone": re.sub(r"^\+[0-9]+[ -]?", "", span),
                 "card": " ".join(re.findall(".{1,4}", _NO_DIGIT.sub("", span)))}
        for form in dict.fromkeys([span] * (kind != "email") + [forms.get(kind, span)]):
            yield before + form + after, [(kind, len(before), len(before) + len(form))]
    for left, right, *_ in stretches(text, certain):
        yield text[left:right], []


def train(examples: list[tuple[str, list[Span]]], rounds: int = ROUNDS) -> SpanField:
    model = SpanField()
    for r in range(rounds):
        for i in np.random.default_rng(r).permutation(len(examples)):
            model.learn(*examples[i], rate=0.2 / (1 + r))
    return model


def drawn_lessons(documents: DataFrame, text: str = "text", sample: int = SAMPLE, most: int = LESSONS) -> DataFrame:
    """At most ``most`` different stretches with their spans, from about ``sample`` documents.

    Each kind, and the stretches without finds, have about equal shares; what one
    can't fill goes to the others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            rows = [{"text": t, "spans": [{"kind": k, "start": a, "end": b} for k, a, b in spans]}
                    for x in part.column(text).to_pylist() for t, spans in lessons(x)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("text", pa.string()), ("spans", pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]))

    share = min(1.0, sample / max(documents.count(), 1))
    order = [F.xxhash64("text"), F.col("text")]
    # Kinds are dealt over many groups, so that no task ranks all stretches of a kind.
    group = Window.partitionBy(F.get("spans", F.lit(0))["kind"], F.pmod(order[0], F.lit(32))).orderBy(*order)
    return (documents.select(text).where(F.rand(seed=2) < share)
            .mapInArrow(run, "text string, spans array<struct<kind: string, start: long, end: long>>").distinct()
            .withColumn("turn", F.row_number().over(group)).orderBy("turn", *order).limit(most).drop("turn"))


def fit(documents: DataFrame, text: str = "text", sample: int = SAMPLE, most: int = LESSONS) -> SpanField:
    """Train on at most ``most`` stretches from about ``sample`` documents. Without finds there, nothing is added later."""
    rows = drawn_lessons(documents, text, sample, most).collect()
    return train([(r["text"], [tuple(s) for s in r["spans"]]) for r in rows])


# ------------------------------------------------------------------ documents

def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_spans(documents: DataFrame, model: SpanField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, ``certain`` and ``spans``, each as ``kind:start:end`` joined by commas.

    Places count code points, ends are exclusive. Null and empty texts have no
    spans. Repeated rows each get a row; other columns are not used.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            found = [find_spans(x, model) for x in part.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(key), *(pa.array([_joined(f[i]) for f in found], pa.string())
                                                                  for i in (0, 1))], [key, "certain", "spans"])

    return documents.select(key, text).mapInArrow(
        run, f"`{key}` {documents.schema[key].dataType.simpleString()}, certain string, spans string")


def mask(text: str | None, model: SpanField) -> str | None:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the union is replaced."""
    out, done = [], 0
    for kind, start, end in sorted(find_spans(text, model)[1], key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return text if not done else "".join(out) + text[done:]


def masked(documents: DataFrame, model: SpanField, text: str = "text") -> DataFrame:
    """All rows and columns of ``documents``, with personal data in the text masked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            at = part.schema.get_field_index(text)
            new = pa.array([mask(x, model) for x in part.column(text).to_pylist()], part.schema.field(at).type)
            yield part.set_column(at, part.schema.field(at), new)

    return documents.mapInArrow(run, documents.schema)
