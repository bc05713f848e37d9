"""License notices in texts, found by patience alignment with notice templates.

Words that occur once in both the text and the template are anchors; the longest run of anchors in
the same order is kept, and the gaps between them are aligned again in the same way.  The phrases
that identify a license must stand in the text unbroken; only the words around them may differ.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from costspark.llm.frames import add_columns, documents
from costspark.llm.notices import Notice, all_notices
from costspark.llm.words import PLAIN_WORDS, Words, split_words

MIN_COVERAGE = 0.8


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Pairs of places with the same word, in order in both lists.

    A gap without a word that is unique on both sides is split at the first place of its rarest
    common word.
    """
    pairs, open_gaps = [], [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        left, right = Counter(text[a:b]), Counter(template[c:d])
        common = left.keys() & right.keys()
        if not common:
            continue
        unique = {w for w in common if left[w] == right[w] == 1}
        if not unique:
            unique = {min(common, key=lambda w: (left[w] * right[w], w))}
        place = {}
        for i in range(b - 1, a - 1, -1):
            if text[i] in unique:
                place[text[i]] = i
        seen, anchors = set(), []
        for j in range(c, d):
            if template[j] in unique and template[j] not in seen:
                seen.add(template[j])
                anchors.append((place[template[j]], j))
        # Longest increasing subsequence of places in the text.
        ends, tails, back = [], [], [-1] * len(anchors)
        for k, (i, _) in enumerate(anchors):
            at = bisect_left(ends, i)
            back[k] = tails[at - 1] if at else -1
            ends[at:at + 1], tails[at:at + 1] = [i], [k]
        chain, k = [], tails[-1]
        while k >= 0:
            chain.append(anchors[k])
            k = back[k]
        chain.reverse()
        pairs += chain
        for (i, j), (m, n) in zip([(a - 1, c - 1), *chain], [*chain, (b, d)]):
            if i + 1 < m and j + 1 < n:
                open_gaps.append((i + 1, m, j + 1, n))
    return sorted(pairs)


def _places(words: list[int], phrase: list[int], start: int = 0) -> int:
    """The first place of ``phrase`` in ``words`` from ``start`` on, or -1."""
    return next((i for i in range(start, len(words) - len(phrase) + 1) if words[i:i + len(phrase)] == phrase), -1)


def _goes_on(words: Words, last: int) -> bool:
    """Whether the name that ends with this word goes on, as "version 2" does in "version 2.1"."""
    if last + 1 >= len(words.start) or words.start[last + 1] != words.end[last] + 1:
        return False
    mark, after = words.data[words.end[last]], words.data[words.start[last + 1]:words.end[last + 1]].tobytes()
    return mark == ord(".") and after[:1].isdigit() and after != b"0" or mark == ord("-") and after not in (b"only", b"or", b"licensed")


def find_licenses(docs: DataFrame, notices: list[Notice] | None = None,
                  coverage: float = MIN_COVERAGE, text: str = "text") -> DataFrame:
    """``docs`` with ``licenses``: license, coverage, first word (from 0) and words from there on.

    A notice is found where its identifying phrases stand word for word and at least ``coverage`` of
    all its words align around them.  A notice whose phrases are part of a longer one that is found too
    does not count.  Each license is listed once, at its best coverage and then first place, in order
    of place.  Null texts and texts without words have none.
    """
    notices = all_notices() if notices is None else notices

    def codes(texts: list[str]) -> list[np.ndarray]:
        return [np.concatenate([np.zeros(0, np.uint64), *[w.code for w in split_words(pa.array([t]), PLAIN_WORDS)]]) for t in texts]

    template_codes = codes([n[1] for n in notices])
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *template_codes]))
    templates = [np.searchsorted(known, c).tolist() for c in template_codes]
    # By first phrase: each notice with its phrases and their places in it.
    by_phrase: dict[tuple[int, ...], list[tuple[int, list[tuple[int, list[int]]]]]] = {}
    for which, (_, _, phrases) in enumerate(notices):
        keys, at = [], 0
        for phrase in codes(list(phrases)):
            phrase = np.searchsorted(known, phrase).tolist()
            at = _places(templates[which], phrase, at)
            if at < 0:
                raise ValueError(f"a phrase of {notices[which][0]} is not in its notice")
            keys.append((at, phrase))
            at += len(phrase)
        by_phrase.setdefault(tuple(keys[0][1]), []).append((which, keys))

    def match(words: Words, number: np.ndarray, present: set[int], low: int, high: int, at: int, which: int, keys: list) -> tuple | None:
        """The notice aligned around its first phrase at ``at``, within the words low:high; ``present`` are the different ones."""
        template, pairs, spots = templates[which], [], []
        inside = set(template)
        if len(inside & present) < coverage * len(inside) - (1 - coverage) * len(template):
            return None
        reach = 2 * len(template)
        own, done = max(low, at - keys[0][0] - reach), 0
        for place, phrase in [*keys, (len(template), [])]:
            if spots and phrase:
                near = number[own:min(high, own + place - done + reach)].tolist()
                at = own + _places(near, phrase)
                if at < own or _goes_on(words, at + len(phrase) - 1):
                    return None
            elif not phrase:
                at = min(high, own + place - done + reach)
            gap = [i for i in range(own, at) if number[i] in inside]
            pairs += [(gap[i], done + j) for i, j in align(number[gap].tolist(), template[done:place])] if gap else []
            spots += range(at, at + len(phrase))
            pairs += zip(range(at, at + len(phrase)), range(place, place + len(phrase)))
            own, done = at + len(phrase), place + len(phrase)
        share = len(pairs) / len(template)
        return (notices[which][0], share, [i for i, _ in pairs], spots) if share >= coverage else None

    def find(batch: pa.RecordBatch) -> list[pa.Array]:
        out: list[list] = [[] for _ in range(batch.num_rows)]
        for words in split_words(batch.column(batch.schema.get_field_index(text)), PLAIN_WORDS):
            if not len(known) or not len(words.code):
                continue
            number = np.minimum(np.searchsorted(known, words.code), len(known) - 1)
            number[known[number] != words.code] = -1
            owner, order = words.owner, np.argsort(number, kind="stable")
            ordered = number[order]
            found: dict[int, list] = {}
            present: dict[int, set[int]] = {}
            for phrase, group in by_phrase.items():
                at = order[slice(*np.searchsorted(ordered, [phrase[0], phrase[0] + 1]))]
                at = at[at + len(phrase) <= len(number)]
                for i, word in enumerate(phrase):
                    at = at[number[at + i] == word]
                for first in at[owner[at] == owner[at + len(phrase) - 1]].tolist():
                    if not _goes_on(words, first + len(phrase) - 1):
                        row = int(owner[first])
                        low, high = words.first[row:row + 2].tolist()
                        if row not in present:
                            present[row] = set(number[low:high].tolist())
                        found.setdefault(row, []).extend(x for which, keys in group if (x := match(words, number, present[row], low, high, first, which, keys)))
            for row, own in found.items():
                taken: dict[int, str] = {}
                best: dict[str, tuple] = {}
                for license, share, places, spots in sorted(own, key=lambda x: (-len(x[2]), -x[1], min(x[2]))):
                    if any(taken.get(i, license) == license for i in spots):
                        for i in places:
                            taken.setdefault(i, license)
                        start, n = min(places) - int(words.first[row]), max(places) - min(places) + 1
                        best[license] = min(best.get(license, (0, 0, 0)), (-share, start, -n))
                out[words.row + row] = [{"license": name, "coverage": -share, "start": start, "words": -n}
                                        for name, (share, start, n) in sorted(best.items(), key=lambda x: (x[1][1], x[0]))]
        kind = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("words", pa.int64())])
        return [pa.array(out, pa.list_(kind))]

    return add_columns(docs, "licenses array<struct<license string, coverage double, start long, words long>>", find)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every document."""
    return find_licenses(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "licenses")
