"""Finds license texts and notices in documents by patience alignment.

A passage is aligned with a template as follows: words that occur once in both
are anchors; the longest run of anchors in the same order on both sides is kept;
the gaps between them are aligned in the same way.  The share of the template's
words that are aligned is its coverage.  Words in braces name the license: they
must stand in the passage as they are, with no other word between them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroscope.llm.license_texts import LICENSE_TEXTS

WORD = re.compile(r"[^\W_]+")
FOUND = "array<struct<license: string, coverage: double, first_word: int, last_word: int>>"


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs``, sorted by their first number, whose second numbers rise."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before[i] = ends[pile - 1] if pile else -1
        tops[pile:pile + 1], ends[pile:pile + 1] = [b], [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def align(text: Sequence[str], template: Sequence[str]) -> list[tuple[int, int]]:
    """Aligned places (in text, in template), rising on both sides."""
    done: list[tuple[int, int]] = []
    todo = [(0, len(text), 0, len(template))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            done.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            done.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        ours, theirs = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {w: i for i, w in enumerate(template[b:b_end], b) if theirs[w] == 1}
        anchors = _rising([(i, place[w]) for i, w in enumerate(text[a:a_end], a) if ours[w] == 1 and w in place])
        if anchors:
            done += anchors
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            todo += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:])]
    return sorted(done)


class Template:
    def __init__(self, name: str, text: str, least: float):
        self.name, self.words, self.least = name, [], least
        self.phrases: dict[tuple[str, ...], list[int]] = {}  # where each phrase in braces begins
        for i, part in enumerate(re.split("[{}]", text.lower())):
            words = WORD.findall(part)
            if i % 2:
                self.phrases.setdefault(tuple(words), []).append(len(self.words))
            self.words += words
        self.naming = sorted({w for p in self.phrases for w in p}, key=lambda w: (-len(w), w))
        self.vocabulary = set(self.words)
        # Of these words a passage with enough coverage has at least one: too few others are in the template.
        spare = int((1 - least) * len(self.words))
        rare = sorted(self.vocabulary, key=lambda w: (-len(w), w))
        n, self.needed = 0, []
        for word in rare:
            self.needed.append(word)
            n += self.words.count(word)
            if n > spare:
                break

    def may_be_in(self, lower: str) -> bool:
        """False only where a text in lower case lacks words that every passage has."""
        if self.naming:
            return all(w in lower for w in self.naming)
        return any(w in lower for w in self.needed)

    def _is_named(self, window: Sequence[str], found: list[tuple[int, int]]) -> bool:
        """Whether every phrase stands where one of its places in the template is aligned."""
        place = {j: i for i, j in found}

        def stands(phrase: tuple[str, ...], start: int) -> bool:
            begins = {place[j] - j + start for j in range(start, start + len(phrase)) if j in place}
            return any(b >= 0 and tuple(window[b:b + len(phrase)]) == phrase for b in begins)

        return all(any(stands(phrase, s) for s in starts) for phrase, starts in self.phrases.items())

    def search(self, words: Sequence[str], places: Sequence[int]) -> Iterator[tuple[float, int, int]]:
        """(coverage, first word, last word) of each passage that covers enough of the template.

        ``places``: where the text has words of the template.  A passage ends where none follows within the
        template's length of words that may be missing, and is cut where the template's rarest word returns.
        """
        slack = max(len(self.words) // 4, 2)
        at = 0
        while at < len(places):
            end = at + 1
            while end < len(places) and places[end] - places[end - 1] <= slack:
                end += 1
            if end - at >= self.least * len(self.words):
                yield from self._passage(words, places[at], places[end - 1] + 1)
            at = end

    def _passage(self, words: Sequence[str], start: int, stop: int) -> Iterator[tuple[float, int, int]]:
        """Windows of twice the template's length, so that a repeated notice is found each time."""
        n = len(self.words)
        while stop - start >= self.least * n:
            window = words[start:min(stop, start + 2 * n)]
            first = self._best_start(window)
            end, first = first + n + n // 4 + 1, max(first, 0)
            found = align(window[first:end], self.words)
            if len(found) >= self.least * n and self._is_named(window[first:end], found):
                yield len(found) / n, start + first + found[0][0], start + first + found[-1][0]
                start += first + found[-1][0] + 1
            else:
                start += max(n // 2, 1)

    def _best_start(self, window: Sequence[str]) -> int:
        """Where the template most likely begins: the offset that most of its words agree on.

        It is negative where the template's first words are missing.
        """
        place: dict[str, list[int]] = {}
        for i, w in enumerate(self.words):
            place.setdefault(w, []).append(i)
        votes = Counter(i - j for i, w in enumerate(window) for j in place.get(w, ()))
        return min(votes, key=lambda o: (-votes[o], o)) if votes else 0


def scan_licenses(
    docs: DataFrame, texts: Sequence[tuple[str, str]] = LICENSE_TEXTS, least: float = 0.8,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Every document's ``key`` and ``licenses``: license, coverage and first and last word of each passage found.

    Words are runs of letters and digits, compared in lower case.  Passages with
    coverage of ``least`` or more that name the license count; where several templates fit one place,
    the one with most aligned words does.  One row per input row, repeated rows
    included; null and empty texts have no licenses.
    """
    templates = [Template(name, body, least) for name, body in texts]

    def scan(document: str) -> list[dict]:
        lower = document.lower()
        likely = [t for t in templates if t.may_be_in(lower)]
        if not likely:
            return []
        words = WORD.findall(lower)
        vocabulary = set().union(*(t.vocabulary for t in likely))
        known = [i for i, w in enumerate(words) if w in vocabulary]
        found = []
        for t in likely:
            places = [i for i in known if words[i] in t.vocabulary]
            found += [(c * len(t.words), c, t.name, a, b) for c, a, b in t.search(words, places)]
        taken: list[dict] = []
        for _, coverage, name, a, b in sorted(found, key=lambda f: (-f[0], f[3], f[2])):
            if all(b < x["first_word"] or a > x["last_word"] for x in taken):
                taken.append({"license": name, "coverage": coverage, "first_word": a, "last_word": b})
        return sorted(taken, key=lambda x: x["first_word"])

    @F.arrow_udf(FOUND)
    def licenses(batch: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())]))
        return pa.array((scan(t.as_py() or "") for t in batch), kind)

    return docs.select(key, licenses(F.col(text)).alias("licenses"))
