"""Language identification with bit-sliced Bloom filters over character n-grams.

One filter row holds a bit for every language, so looking up an n-gram returns all languages that
contain it at once.  A text goes to the language with the most n-grams, after the hits expected
from false positives are taken off.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.llm.frames import add_columns, bounded_sample, documents
from costspark.llm.words import mix, runs, text_bytes

POSITIONS = 1 << 20        # rows of the filter
TRAINING_TEXTS = 20_000    # about this many labelled texts are learned from
TYPICAL = 0.4              # an n-gram belongs to a language that uses it this often, against its heaviest user
UNDETERMINED = "und"

_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_PLAIN = np.where(_LETTER, _BYTES, 32).astype(np.uint64)


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[w, p]`` has bit b set when a gram at position p belongs to language 64 * w + b."""

    languages: list[str]
    masks: np.ndarray
    false_hits: np.ndarray


def _grams(column: pa.Array):
    """Per run of rows: first row, last row, and the owner row and code of every four-byte gram."""
    data, offsets = text_bytes(column)
    for low, high in runs(offsets):
        x = _PLAIN[data[offsets[low]:offsets[high]]]
        if len(x) < 4:
            yield low, high, np.zeros(0, np.int64), np.zeros(0, np.uint64)
            continue
        gram = x[:-3] << np.uint64(24) | x[1:-2] << np.uint64(16) | x[2:-1] << np.uint64(8) | x[3:]
        edges = offsets[low:high + 1] - offsets[low]
        owner = np.repeat(np.arange(high - low), np.diff(edges))
        gap = x == 32
        use = (owner[:-3] == owner[3:]) & ~(gap[:-3] & gap[1:-2]) & ~(gap[1:-2] & gap[2:-1])
        yield low, high, owner[:-3][use], gram[use]


def _positions(gram: np.ndarray, positions: int) -> tuple[np.ndarray, np.ndarray]:
    h = mix(gram + np.uint64(1))
    return h % np.uint64(positions), (h >> np.uint64(32)) % np.uint64(positions)


def _spaced(text: Column) -> Column:
    """Lower case, with room around it so that even a one-letter text has an n-gram."""
    return F.concat(F.lit(" "), F.lower(text), F.lit("  "))


def fit_language_filters(texts: DataFrame, text: str = "text", lang: str = "lang",
                         positions: int = POSITIONS, typical: float = TYPICAL) -> LanguageFilters:
    """Learn the filters from labelled texts; rows without a text or a language are left out."""
    rows = texts.select(_spaced(F.col(text)).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()

    def count(batches):
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            which = langs.indices.to_numpy().astype(np.uint64)
            for low, _, owner, gram in _grams(batch.column(0)):
                keys, n = np.unique(which[low + owner] << np.uint64(32) | gram, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64))),
                     pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"])

    counts = (rows.mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist())
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals, key=lambda name: (-totals[name], name))
    masks = np.zeros((max(1, -(-len(languages) // 64)), positions), dtype=np.uint64)
    if languages:
        info = counts.sparkSession.createDataFrame(
            [(name, i, float(totals[name])) for i, name in enumerate(languages)], "lang string, number int, total double")
        rates = counts.join(F.broadcast(info), "lang").withColumn("rate", F.col("n") / F.col("total"))
        best = rates.groupBy("gram").agg(F.max("rate").alias("best"), F.collect_list(F.struct("number", "rate", "n")).alias("of"))

        def place(batches):
            for batch in batches:
                gram, number = (batch.column(i).to_numpy().astype(np.uint64) for i in (0, 1))
                at = np.concatenate(_positions(gram, positions)).astype(np.int64)
                both = np.concatenate([number, number])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at), pa.array((both // 64).astype(np.int64)),
                     pa.array((np.uint64(1) << (both % np.uint64(64))).view(np.int64))], names=["at", "word", "mask"])

        own = (best.select("gram", "best", F.explode("of").alias("l"))
               .where((F.col("l.rate") >= typical * F.col("best")) & (F.col("l.n") > 1))
               .select("gram", F.col("l.number").cast("long").alias("number")))
        bits = (own.mapInArrow(place, "at long, word long, mask long")
                .groupBy("at", "word").agg(F.bit_or("mask").alias("mask")).toPandas())  # at most one row per position
        masks[bits["word"].to_numpy(), bits["at"].to_numpy()] = bits["mask"].to_numpy().view(np.uint64)
    counts.unpersist()
    fill = np.array([np.count_nonzero(masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))])
    return LanguageFilters(languages, masks, (fill / positions) ** 2)


def identify_language(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its share of the n-grams that any language claims.

    A text that is null or has no letter is ``und`` with score 0.  Ties go to the language with
    more training text.  Without any learned language every text is ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # fixed size: positions x 8 bytes

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        own = shared.value
        letters = batch.column(batch.schema.get_field_index("_has_letter")).to_numpy(zero_copy_only=False).astype(bool)
        found = np.zeros((batch.num_rows, max(1, len(own.languages))))
        for low, high, owner, gram in _grams(batch.column(batch.schema.get_field_index("_lowered"))):
            a, b = _positions(gram, own.masks.shape[1])
            total = np.bincount(owner, minlength=high - low)
            hits = [masks[a] & masks[b] for masks in own.masks]
            for i, chance in enumerate(own.false_hits):
                hit = hits[i // 64] >> np.uint64(i % 64) & np.uint64(1)
                n = np.bincount(owner, weights=hit, minlength=high - low)
                found[low:high, i] = np.maximum(0, (n - chance * total) / max(1e-9, 1 - chance))
        best = found.argmax(axis=1)
        score = found[np.arange(len(found)), best] / np.maximum(found.sum(axis=1), 1e-9)
        known = letters & (len(own.languages) > 0)
        names = np.array([*own.languages, UNDETERMINED], dtype=object)
        return [pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                pa.array(np.where(known, np.clip(score, 0, 1), 0.0))]

    ready = docs.withColumns({"_lowered": _spaced(F.col(text)),
                              "_has_letter": F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))})
    return add_columns(ready, "lang_pred string, score double", predict).drop("_lowered", "_has_letter")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third of the documents (by a checksum of doc_id) that is never learned from.
    """
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labelled = docs.where(~held_out & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    filters = fit_language_filters(bounded_sample(labelled, TRAINING_TEXTS, "doc_id"))
    found = identify_language(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
