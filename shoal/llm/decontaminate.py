"""Find benchmark items in training documents: a BM25 index searched with block-max WAND."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.common import arrow_column, distinct, plain_words, read

PART_WORDS = 32      # longer items are indexed in parts of at most this many words
TIERS = 48           # groups of parts of like length, whose maxima rule most passages out
POSTING_BLOCK = 16   # postings that share a stored maximum
GRAM = 3             # words in the runs that verify a match
MIN_WORDS = 5        # shorter items occur everywhere by chance and are not searched
K1, B = 1.2, 0.75
MATCHES = "array<struct<item_id: bigint, position: int, score: double, " \
          "question_overlap: double, answer_overlap: double>>"


class Index:
    """Inverted index of items (item_id, question words, answer words).

    A posting's weight is its BM25 contribution divided by the part's score for
    itself, so a passage that holds the whole part scores 1.
    """

    def __init__(self, items: list[tuple[int, list[bytes], list[bytes]]]):
        self.items = [item for item in items if len(item[1]) + len(item[2]) >= MIN_WORDS]
        self.vocabulary: dict[bytes, int] = {}
        parts = []
        for number, (_, question, answer) in enumerate(self.items):
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in question + answer]
            pieces = math.ceil(len(words) / PART_WORDS)
            for k in range(pieces):
                parts.append((number, Counter(words[len(words) * k // pieces:
                                                    len(words) * (k + 1) // pieces])))
        # A short part gives its words large weights, so parts are numbered by length.
        parts.sort(key=lambda part: sum(part[1].values()))
        self.part_item = [number for number, _ in parts]
        frequency = Counter(t for _, part in parts for t in part)
        mean = sum(sum(part.values()) for _, part in parts) / max(1, len(parts))
        # Each tier has postings of its own, in order of the parts, with the
        # greatest weight of every block.
        self.postings = [defaultdict(list) for _ in range(TIERS)]
        # A term's greatest weight in each tier; the last row is for unknown words.
        self.tier_most = np.zeros((len(self.vocabulary) + 1, TIERS), np.float32)
        for p, (_, part) in enumerate(parts):
            tier = p * TIERS // len(parts)
            norm = K1 * (1 - B + B * sum(part.values()) / mean)
            weight = {t: math.log(1 + (len(parts) - frequency[t] + 0.5) / (frequency[t] + 0.5))
                      * n * (K1 + 1) / (n + norm) for t, n in part.items()}
            whole = sum(weight.values())
            for t, w in weight.items():
                self.postings[tier][t].append((p, w / whole))
                self.tier_most[t, tier] = max(self.tier_most[t, tier], w / whole)
        self.block_most = [{t: [max(w for _, w in p[i:i + POSTING_BLOCK])
                                for i in range(0, len(p), POSTING_BLOCK)]
                            for t, p in postings.items()} for postings in self.postings]
        self.grams = [tuple(self.gram_set(self.terms(words)) for words in item[1:]) for item in self.items]

    def terms(self, words: list[bytes]) -> np.ndarray:
        get, unknown = self.vocabulary.get, len(self.vocabulary)
        return np.array([get(w, unknown) for w in words], np.int64)

    def gram_set(self, terms: np.ndarray) -> np.ndarray:
        """Runs of ``GRAM`` words as numbers; fewer words have none."""
        total = np.zeros(max(0, len(terms) - GRAM + 1), np.int64)
        for k in range(GRAM):
            total = total * (len(self.vocabulary) + 1) + terms[k:k + len(total)]
        return distinct(total)

    def search(self, terms: list[int], tier: int, least: float) -> list[tuple[int, float]]:
        """Parts of a tier that score at least ``least`` for a passage of these terms.

        Cursors stand on one posting per term.  Only a part at which the maxima
        of the terms up to it reach ``least`` can qualify, and it is scored only
        if the maxima of the posting blocks it lies in reach ``least`` as well.
        """
        postings, block_most = self.postings[tier], self.block_most[tier]
        found, at = [], {t: 0 for t in terms if t in postings}
        most = {t: float(self.tier_most[t, tier]) for t in at}

        def forward(t: int, part: int) -> None:
            """Move a term's cursor to its first posting at or after ``part``."""
            i = bisect_left(postings[t], (part,), at[t])
            if i < len(postings[t]):
                at[t] = i
            else:
                del at[t]

        while True:
            order = sorted((postings[t][i][0], t) for t, i in at.items())
            bound, pivot = 0.0, None
            for part, t in order:
                bound += most[t]
                if bound >= least:
                    pivot = part
                    break
            if pivot is None:
                return found
            upto = [t for part, t in order if part <= pivot]
            for t in upto:
                forward(t, pivot)
            upto = [t for t in upto if t in at]
            if sum(block_most[t][at[t] // POSTING_BLOCK] for t in upto) >= least:
                score = sum(postings[t][at[t]][1] for t in upto if postings[t][at[t]][0] == pivot)
                if score >= least:
                    found.append((pivot, score))
            for t in upto:
                forward(t, pivot + 1)

    def matches(self, text: str | None, least: float, overlap: float) -> list[dict]:
        """The items found in a text, each at its best passage."""
        terms = self.terms(plain_words(text))
        # Passages are pairs of neighbouring half passages, so every run of up to
        # PART_WORDS words lies whole in one of them.
        unknown = len(self.vocabulary)
        half = np.arange(len(terms)) // PART_WORDS
        seen = distinct(half * (unknown + 1) + terms)
        starts = np.searchsorted(seen, np.arange(half[-1] + 1 if len(half) else 0) * (unknown + 1))
        bounds = np.add.reduceat(self.tier_most[seen % (unknown + 1)], starts) \
            if len(seen) else np.zeros((0, TIERS))
        bounds[:-1] += bounds[1:].copy()
        best: dict[int, dict] = {}
        for k, tier in np.argwhere(bounds >= least).tolist():
            start = k * PART_WORDS
            # Words in both halves counted twice in the bound; now they count once.
            passage = distinct(terms[start:start + 2 * PART_WORDS])
            if self.tier_most[passage, tier].sum() < least:
                continue
            for part, score in self.search(passage.tolist(), tier, least):
                number = self.part_item[part]
                item_id, question, answer = self.items[number]
                reach = len(question) + len(answer)
                around = self.gram_set(terms[max(0, start - reach):start + 2 * PART_WORDS + reach])
                shares = [np.isin(g, around).mean() if len(g) else 1.0 for g in self.grams[number]]
                if min(shares) >= overlap and score > best.get(number, {"score": 0.0})["score"]:
                    best[number] = {"item_id": item_id, "position": start, "score": score,
                                    "question_overlap": shares[0], "answer_overlap": shares[1]}
        return [best[number] for number in sorted(best)]


def leaked_items(docs: DataFrame, items: DataFrame, least: float = 0.6, overlap: float = 0.4,
                 index_items: int = 20_000) -> Column:
    """A column for ``docs``: the benchmark items that ``text`` holds.

    ``items`` has item_id, question and answer.  Every passage of every text is
    a query; items scoring at least ``least`` of their own score are retrieved
    and kept if at least ``overlap`` of the word runs of the question and of the
    answer occur around the passage.  Case and punctuation don't matter.

    An index holds ``index_items`` items at most; a larger benchmark is split
    over several, each with its own term statistics.  Items under five words or
    null are not searched; an answer under three words counts as found.  Null and
    empty texts hold nothing.
    """
    items = items.where("item_id is not null").dropDuplicates(["item_id", "question", "answer"])
    shards = max(1, math.ceil(items.count() / index_items))
    columns = []
    for k in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(shards)) == k) \
            .select("item_id", "question", "answer").orderBy("item_id", "question").collect()
        index = Index([(r[0], plain_words(r[1]), plain_words(r[2])) for r in rows])
        columns.append(arrow_column(docs, finder(docs.sparkSession.sparkContext.broadcast(index),
                                                 least, overlap), MATCHES, "text"))
    return F.concat(*columns) if shards > 1 else columns[0]


def finder(index: Broadcast, least: float, overlap: float):
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([index.value.matches(t, least, overlap) for t in texts.to_pylist()],
                        MATCH_TYPE)

    return find


MATCH_TYPE = pa.list_(pa.struct([
    ("item_id", pa.int64()), ("position", pa.int32()), ("score", pa.float64()),
    ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))


def halves(benchmark: DataFrame) -> DataFrame:
    """Items of (item_id, text): the first half of the words asks, the second answers."""
    words = F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")
    middle = F.ceil(F.size(words) / 2).cast("int")
    return benchmark.select("item_id", F.array_join(F.slice(words, 1, middle), " ").alias("question"),
                            F.array_join(F.slice(words, middle + 1, F.size(words)), " ").alias("answer"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a training document, with the passage's word
    position, its score and how much of question and answer it repeats."""
    docs = read(spark, folder, "documents")
    found = leaked_items(docs, halves(read(spark, folder, "benchmark")))
    return docs.select("doc_id", F.explode(found).alias("m")).select("doc_id", "m.*")
