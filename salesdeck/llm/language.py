"""Language identification by words first, and by ever shorter character n-grams for unseen words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST_GRAM = 4
MEMORY = 50_000
GRAMS_AT_ONCE = 100_000
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Frequencies:
    """Log frequency of keys by language. Only languages that have a key take up space for it."""

    places: dict[str, int]
    edges: np.ndarray
    languages: np.ndarray
    logs: np.ndarray
    unseen: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def rows(self, places: list[int]) -> np.ndarray:
        """The log frequencies at each of the places, with a column for every language."""
        starts = self.edges[places]
        sizes = self.edges[np.asarray(places, np.int64) + 1] - starts
        row = np.repeat(np.arange(len(places)), sizes)
        held = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(len(row))
        found = np.tile(self.unseen, (len(places), 1))
        found[row, self.languages[held]] = self.logs[held]
        return found


@dataclass(frozen=True)
class LanguageModel:
    """Log frequency of each known word, and of each n-gram of the known words, in every language."""

    languages: list[str]
    words: Frequencies
    grams: Frequencies

    def scores(self, words: list[str]) -> np.ndarray:
        """Log frequency of each word by language; for an unseen one, the mean of its longest known n-grams."""
        result = np.zeros((len(words), len(self.languages)))
        places = [self.words.places.get(w, -1) for w in words]
        known = [k for k, p in enumerate(places) if p >= 0]
        if known:
            result[known] = self.words.rows([places[k] for k in known])
        grams, sizes = [], np.zeros(len(words), np.int64)
        for k, word in enumerate(words):
            if places[k] < 0:
                found = self._longest_grams(f"_{word}_")
                grams += found
                sizes[k] = len(found)
        unseen = np.repeat(np.arange(len(words)), sizes)
        for start in range(0, len(grams), GRAMS_AT_ONCE):
            part = slice(start, start + GRAMS_AT_ONCE)
            np.add.at(result, unseen[part], self.grams.rows(grams[part]))
        return result / np.maximum(sizes, 1)[:, None]

    def _longest_grams(self, edged: str) -> list[int]:
        """Places of the n-grams of a word, for the greatest n of which any is known."""
        get = self.grams.places.get
        for n in range(LONGEST_GRAM, 0, -1):
            found = [p for k in range(len(edged) - n + 1) if (p := get(edged[k : k + n])) is not None]
            if found:
                return found
        return []


def _log_frequencies(counts: DataFrame, key: str, languages: list[str], keep: int) -> Frequencies:
    """Of the `keep` most frequent keys of each language: the log of their share in every language.

    Each of all different keys counts half a time more than it was seen. So a language with few texts does not make
    keys that it never had likely.
    """
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    total = np.array([totals[x] for x in languages], float) + 0.5 * counts.select(key).distinct().count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), key))  # as many rows as the sample of a language has keys
    by_key = counts.withColumn("rank", rank).groupBy(key).agg(F.min("rank").alias("best"), F.collect_list("lang").alias("langs"), F.collect_list("n").alias("ns"))
    rows = by_key.where(F.col("best") <= keep).select(key, "langs", "ns").collect()
    number = {x: k for k, x in enumerate(languages)}
    held = np.array([number[x] for r in rows for x in r.langs], np.int64)
    seen = np.array([n for r in rows for n in r.ns], float)
    edges = np.cumsum([0, *(len(r.langs) for r in rows)])
    return Frequencies({r[key]: k for k, r in enumerate(rows)}, edges, held, np.log((seen + 0.5) / total[held]), np.log(0.5 / total))


def train(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", documents: int = 10_000, words: int = 20_000, grams: int = 50_000
) -> LanguageModel:
    """Learns from about `documents` texts of each language, chosen by a hash of their ids; all, if there are fewer.

    Keeps the `words` and `grams` seen most often in each language, so the model's size does not grow with the corpus.
    Rows with a null id, text or language are not used; without any others the model knows no language.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = rows.groupBy("lang").agg(F.count("*").alias("size"))
    rows = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000 * F.col("size") < documents)
    counts = rows.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = counts.groupBy("lang", "word").agg(F.count("*").alias("n")).persist()
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    edged = F.concat(F.lit("_"), "word", F.lit("_"))
    parts = [
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(edged) - n + 1, F.lit(1))), lambda k, n=n: F.substring(edged, k, F.lit(n)))
        for n in range(1, LONGEST_GRAM + 1)
    ]
    pieces = counts.select("lang", F.explode(F.concat(*parts)).alias("gram"), "n").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    model = LanguageModel(languages, _log_frequencies(counts, "word", languages, words), _log_frequencies(pieces, "gram", languages, grams))
    counts.unpersist()
    return model


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: `doc_id`, `lang_pred` and `score`, the probability of that language given the text.

    A null text, one without letters, and any text under a model without languages gives `und` and score 0.
    Repeated rows each give a row; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the parameters of `train`

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        places: dict[str, int] = {}
        table = np.empty((MEMORY, len(model.languages)))
        for batch in batches:
            languages, scores = [], []
            for text in batch.column("text"):
                words = _WORD.findall((text.as_py() or "").lower())
                if not model.languages or not any(c.isalpha() for w in words for c in w):
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = np.zeros(len(model.languages))
                for start in range(0, len(words), 10_000):
                    part = words[start : start + 10_000]
                    if len(places) > MEMORY - len(part):
                        places.clear()
                    new = list(set(part).difference(places))
                    if new:
                        table[len(places) : len(places) + len(new)] = model.scores(new)
                        places.update(zip(new, range(len(places), len(places) + len(new))))
                    total += table[np.fromiter(map(places.__getitem__, part), np.int64, len(part))].sum(0)
                best = int(total.argmax())
                languages.append(model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.record_batch([batch.column("id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(predict, "doc_id long, lang_pred string, score double")
