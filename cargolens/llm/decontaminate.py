"""Benchmark items that documents repeat, also with other numbers, names or units.

Both sides are cut into windows of words, which are hashed and joined. Plain
windows hold the words as they are, in lower case, and find copies in any
case. In template windows, numbers, names and units are typed placeholders.
The values behind the placeholders, the slots, then tell a new version of a
question from a chance match: within one passage, equal values of the item
must stand for equal values in the document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.arrow import slices
from cargolens.llm.bits import bit_filter, maybe_in
from cargolens.llm.shingles import mix

WINDOW = 8
#: Items of fewer words are too unspecific to be looked for.
LEAST_WORDS = 4
NUMBER_WORDS = frozenset("""two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    half twice""".split())
UNITS = frozenset("""mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce
    ounces pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours
    day days week weeks month months year years mph km/h m/s °c °f k degree degrees percent % $ € £ cent cents dollar
    dollars euro euros v w kw j kj n pa hz""".split())
_EDGES = ".,;:!?\"'()[]{}<>«»„“”‘’…¿¡*_`|~-–—。、，？！：；「」『』（）《》【】"
#: Characters of scripts that put no spaces between words: each counts as a word.
_UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3005\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_PARTS = re.compile(f"[{_UNSPACED}]|[^{_UNSPACED}]+")
_MEASURE = re.compile(r"(\D*\d(?:[\d.,/:]*\d)?)(\D+)")
_NUMBER, _UNIT, _CAPITAL, _ENDS, _JOINED, _STOPS = 1, 2, 4, 8, 16, 32
_FLAGS = 63
_PLACEHOLDERS = np.array([0] + [xxhash.xxh3_64_intdigest(kind, 1) for kind in ("number", "unit", "name")], np.uint64)
_AS_NUMBER, _AS_UNIT, _AS_NAME = 1, 2, 3
_DIGIT = re.compile(r"\d")
_BASE = 0xA0761D6478BD642B


def _core(word: str) -> str:
    return word.strip(_EDGES).casefold()


def _parts(word: str) -> list[str]:
    """The words in a run without white space: characters of unspaced scripts, numbers, and the units behind them."""
    out = []
    for part in _PARTS.findall(word):
        measure = _MEASURE.fullmatch(part)
        out += measure.groups() if measure and _core(measure[2]) in UNITS else [part]
    return out


class _Codes(dict):
    """The code of each word seen: a hash, with what the word may be in the lowest six bits; 0 for bare punctuation."""

    def __missing__(self, word: str) -> int:
        bare = word.strip(_EDGES)
        if not bare:
            return 0
        core = bare.casefold()
        kind = (_NUMBER if core in NUMBER_WORDS or not core.isalpha() and _DIGIT.search(core) else 0) | (_UNIT if core in UNITS else 0)
        if bare[0].isupper():
            kind |= _CAPITAL
        if word[-1] in _EDGES:
            kind |= _STOPS | (_ENDS if word.rstrip("\"')]»”’")[-1:] in (".", "!", "?", ":", "。", "？", "！", "：") else 0)
        if (kind & _NUMBER or max(core) >= _UNSPACED[0]) and len(_parts(word)) > 1:
            kind |= _JOINED
        if len(self) > 400_000:
            self.clear()
        code = xxhash.xxh3_64_intdigest(core) & ~_FLAGS | kind
        if len(word) <= 64:
            self[word] = code
        return code


_codes = _Codes()


def _coded(words: list[str]) -> np.ndarray:
    return np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))


class _Runs:
    """Hashes of any runs of codes, as differences of running sums: polynomials modulo 2^64."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self.powers(_BASE, len(codes)), dtype=np.uint64)])
        self.back = self.powers(pow(_BASE, -1, 1 << 64), len(codes) + 1)

    @staticmethod
    def powers(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        return np.multiply.accumulate(out)

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.back[start]


@dataclass
class Windows:
    """Windows by hash: first word, token at which they begin, and the words between which their slots lie."""

    hashes: np.ndarray
    start: np.ndarray
    token: np.ndarray
    slots: np.ndarray
    stop: np.ndarray

    def where(self, kept: np.ndarray) -> Windows:
        return Windows(*(column[kept] for column in vars(self).values()))


class Words:
    """The words of some texts, laid end to end, and the tokens that templates make of them.

    A number holds a digit or is a number word; a unit follows a number; a
    name has a capital letter and doesn't begin a sentence. Each of them is
    a token with a placeholder; neighbouring names are one token, and so are
    neighbouring numbers. Every other word is a token of its own.
    """

    def __init__(self, texts: list[str | None]):
        split = [(x or "").split() for x in texts]
        words = list(chain.from_iterable(split))
        text = np.repeat(np.arange(len(split)), np.fromiter(map(len, split), np.int64, len(split)))
        codes = _coded(words)
        joined = np.flatnonzero(codes & np.uint64(_JOINED))
        if len(joined):
            sizes, apart, done = np.ones(len(words), np.int64), [], 0
            for i in joined.tolist():
                parts = _parts(words[i])
                apart += words[done:i]
                apart += parts
                sizes[i], done = len(parts), i + 1
            words = apart + words[done:]
            text, codes, new = (np.repeat(x, sizes) for x in (text, codes, sizes > 1))
            codes[new] = _coded([words[i] for i in np.flatnonzero(new).tolist()])
        at = np.flatnonzero(codes)
        codes, self.text, self.words, self.at = codes[at], text[at], words, at

        def has(flag: int) -> np.ndarray:
            return (codes & np.uint64(flag)) > 0

        def after(flags: np.ndarray) -> np.ndarray:
            return np.concatenate([[False], flags[:-1]])[:len(flags)]

        opens = np.diff(self.text, prepend=-1) > 0
        number = has(_NUMBER)
        self.kinds = np.where(has(_CAPITAL) & ~opens & ~after(has(_ENDS)), _AS_NAME, 0)
        self.kinds[number] = _AS_NUMBER
        self.kinds[has(_UNIT) & after(number) & ~opens] = _AS_UNIT
        self.codes = codes & np.uint64(~_FLAGS & (1 << 64) - 1)
        same = (self.kinds == np.concatenate([[0], self.kinds[:-1]])[:len(at)]) & np.isin(self.kinds, (_AS_NUMBER, _AS_NAME))
        begins = ~same | opens | after(has(_STOPS)) | (np.diff(at, prepend=-1) > 1)
        self.token = np.cumsum(begins) - 1
        self.first = np.append(np.flatnonzero(begins), len(codes))
        held = self.kinds[self.first[:-1]]
        self.placeholders = np.concatenate([[0], np.cumsum(held > 0)])
        self._plain = _Runs(self.codes)
        self._template = _Runs(np.where(held > 0, _PLACEHOLDERS[held], self.codes[self.first[:-1]]))

    def plain(self, size: int) -> Windows:
        """Windows of words as they are."""
        start = np.arange(max(len(self.codes) - size + 1, 0))
        start = start[self.text[start] == self.text[start + size - 1]]
        stop = start + size
        return Windows(mix(self._plain.between(start, stop)), start, self.token[start], stop, stop)

    def template(self, size: int) -> Windows:
        """Windows of tokens in which half or more are no placeholders."""
        token = np.arange(max(len(self.first) - size, 0))
        start, stop = self.first[token], self.first[token + size]
        kept = self._specific(start, stop, self.placeholders[token + size] - self.placeholders[token], size)
        return Windows(mix(self._template.between(token, token + size)), start, token, start, stop).where(kept)

    def template_after_name(self, size: int) -> Windows:
        """Template windows that begin with a name taken as a plain word: it may begin a sentence without a mark before it."""
        start = np.flatnonzero(self.kinds == _AS_NAME)
        follows = self.token[start] + 1
        more = (self.first[follows] > start + 1).astype(np.int64)  # the rest of a longer name is a token
        end = follows + size - 1 - more
        inside = end < len(self.first)
        start, follows, more, end = start[inside], follows[inside], more[inside], end[inside]
        base, rest = np.uint64(_BASE), self._template.between(follows, end)
        rest = np.where(more > 0, _PLACEHOLDERS[_AS_NAME] + base * rest, rest)
        stop = self.first[end]
        kept = self._specific(start, stop, self.placeholders[end] - self.placeholders[follows] + more, size)
        return Windows(mix(self.codes[start] + base * rest), start, follows - 1 - more, start + 1, stop).where(kept)

    def _specific(self, start: np.ndarray, stop: np.ndarray, placeholders: np.ndarray, size: int) -> np.ndarray:
        return (self.text[start] == self.text[stop - 1]) & (stop - start >= LEAST_WORDS) & (2 * placeholders <= size) & (size > 2)

    def values(self, start: int, stop: int) -> list[str]:
        """What stands for the placeholders between two words."""
        out = []
        while start < stop:
            end = int(self.first[self.token[start] + 1])
            if self.kinds[start]:
                out.append(" ".join(_core(self.words[i]) for i in self.at[start:end]))
            start = end
        return out


def _item_rows(texts: list[str | None]) -> Iterator[tuple]:
    """(text, window, token, slots, size, place, open, total, total_open) for all windows of each text.

    A text's windows have WINDOW words or tokens, or all if there are fewer.
    A place is open if a template window begins there.
    """
    for i, text in enumerate(texts):
        words = Words([text])
        if len(words.codes) < LEAST_WORDS:
            continue
        sizes = min(WINDOW, len(words.codes)), min(WINDOW, len(words.first) - 1)
        plain, template = words.plain(sizes[0]), words.template(sizes[1])
        is_open = set(template.start.tolist())
        for found, size in zip((plain, template), sizes, strict=True):
            for window, start, token, *slots in zip(found.hashes.view(np.int64).tolist(), *(
                    x.tolist() for x in (found.start, found.token, found.slots, found.stop)), strict=True):
                values = words.values(*slots)
                if found is plain or values:  # without slots, it is a plain window
                    yield i, window, token, values, size, start, start in is_open, len(plain.start), len(is_open)


def _document_rows(texts: list[str | None], plain: list[int], template: list[int], known: np.ndarray) -> Iterator[tuple]:
    """(text, window, token, slots) for the windows of these sizes that ``known`` may hold."""
    words = Words(texts)
    for found in chain(map(words.plain, plain), map(words.template, template), map(words.template_after_name, template)):
        found = found.where(maybe_in(known, found.hashes))
        for window, start, token, *slots in zip(found.hashes.view(np.int64).tolist(), *(
                x.tolist() for x in (found.start, found.token, found.slots, found.stop)), strict=True):
            yield int(words.text[start]), window, token, words.values(*slots)


def _rows(df: DataFrame, key: str, text: str, make: Callable[[list], Iterator[tuple]], columns: str) -> DataFrame:
    """The rows that ``make`` gives for the texts, with the text's key in place of its number."""
    kind = "string" if df.schema[key].dataType.simpleString() == "string" else "long"
    arrow = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}
    fields = [f.split() for f in f"key {kind}, window long, token long, slots array<string>{columns}".split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            keys = part.column(key).to_pylist()
            rows = [(keys[i], *rest) for i, *rest in make(part.column(text).to_pylist())]
            values = list(zip(*rows, strict=True)) or [[]] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(v, arrow[t]) for v, (_, t) in zip(values, fields, strict=True)],
                                             [name for name, _ in fields])

    return df.where(F.col(key).isNotNull()).select(F.col(key).cast(kind).alias(key), text).mapInArrow(
        run, ", ".join(map(" ".join, fields)))


def find_leaks(documents: DataFrame, benchmark: DataFrame, share: float = 0.5, key: str = "doc_id",
               item: str = "item_id", text: str = "text") -> DataFrame:
    """Documents that repeat a benchmark item: (doc_id, item_id, share, changed), one row for each such pair.

    ``share`` is the part of the item's windows that the document has, at
    least the wanted one: of all windows, or of those that may have other
    values, whichever is more. ``changed`` tells whether any of them has
    other numbers, names or units. A passage in which one value of the item
    stands for two different ones doesn't count. Items made mostly of numbers
    and names are found with their own values only. Null texts and items of
    fewer than LEAST_WORDS words match nothing. In scripts without spaces,
    each character is a word. Repeated documents or items are reported once
    for each pair of ids; rows with a null id are left out.
    """
    items = _rows(benchmark, item, text, _item_rows, ", size long, place long, open boolean, total long, total_open long")
    sizes = items.select("size", (F.size("slots") > 0).alias("template")).distinct().collect()  # at most WINDOW of each
    plain, template = (sorted(r["size"] for r in sizes if r["template"] is t) for t in (False, True))
    known = bit_filter(items, F.col("window"))
    found = _rows(documents, key, text, lambda texts: _document_rows(texts, plain, template, known), "")
    pairs = found.alias("d").join(items.alias("i"), "window").select(
        F.col("d.key").alias(key), F.col("i.key").alias(item), "place", "open", "total", "total_open",
        (F.col("d.token") - F.col("i.token")).alias("start"), F.arrays_zip(F.col("i.slots").alias("was"), F.col("d.slots").alias("now")).alias("slots"))
    passages = pairs.groupBy(key, item, "start").agg(
        F.collect_set("place").alias("places"), F.collect_set(F.when(F.col("open"), F.col("place"))).alias("open"),
        F.max("total").alias("total"), F.max("total_open").alias("total_open"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    steady = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: s["was"])))

    def part(places: str, total: str):
        return F.size(F.array_distinct(F.flatten(F.collect_set(places)))) / F.nullif(F.max(total), F.lit(0))

    return (passages.where(steady).groupBy(key, item).agg(
        F.greatest(part("places", "total"), part("open", "total_open")).alias("share"),
        F.max(F.exists("slots", lambda s: s["was"] != s["now"])).alias("changed"))
        .where(F.col("share") >= share))


def without_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents that repeat no benchmark item; those without an id stay."""
    return documents.join(find_leaks(documents, benchmark, key=key, **options).select(key).distinct(), key, "left_anti")
