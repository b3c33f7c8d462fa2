"""Remove personal data, and the terms that would give it away."""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.common import arrow_column, free_name, keep, map_batches, read
from shoal.operators.dedupe import sized_broadcast

KINDS = ("email", "ip", "card", "phone")

# Looking behind for a digit changes no match, but keeps long runs of digits linear.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Every text with personal data has a stretch like this, and few others do.
_MAYBE = r"@[A-Za-z0-9-]|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9](?:[ -]?[0-9]){13}|\+[0-9]"
_TERM = re.compile(r"[^\W\d_]{3,}")


def luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, order of the kind, end) of e-mail addresses, IP addresses,
    payment cards and phone numbers; offsets count code points."""
    spans, after = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > after and _is_local(text[start - 1]):
            start -= 1
        if start < m.start():
            spans.append((start, 0, m.end()))
            after = m.end()
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = re.sub("[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _is_local(c: str) -> bool:
    return c.isascii() and (c.isalnum() or c in "._%+-")


def entity(text: str, span: tuple[int, int, str]) -> int:
    """A number for the person or machine behind a span, however it is written."""
    value = text[span[0]:span[2]].lower()
    value = value if span[1] < 2 else re.sub("[^0-9]", "", value)
    return xxhash.xxh3_64_intdigest(f"{span[1]}:{value}") - 2**63


def named_entities(docs: DataFrame) -> DataFrame:
    """(digest, entities, terms) of every distinct text with personal data: whom it
    names, and the terms anywhere in it outside that data."""
    def function(batch: pa.RecordBatch) -> dict:
        rows = {}
        for digest, text in zip(batch["digest"].to_pylist(), batch["text"].to_pylist()):
            if digest not in rows and (spans := personal_data(text)):
                rest, at = [], 0
                for start, _, end in spans:
                    rest.append(text[at:start])
                    at = max(at, end)
                terms = {t.lower() for t in _TERM.findall(" ".join([*rest, text[at:]]))}
                rows[digest] = sorted({entity(text, s) for s in spans}), sorted(terms)
        return {"digest": pa.array(rows, pa.int64()),
                "entities": pa.array([e for e, _ in rows.values()], pa.list_(pa.int64())),
                "terms": pa.array([t for _, t in rows.values()], pa.list_(pa.string()))}

    return map_batches(docs.where(F.col("text").rlike(_MAYBE)), function,
                       "digest long, entities array<long>, terms array<string>") \
        .dropDuplicates(["digest"])


def surely(k: Column, n: Column, z: float = 1.96) -> Column:
    """The share that ``k`` of ``n`` cases prove: the lower end of Wilson's 95 % interval."""
    half = F.sqrt(k * (n - k) / n + z * z / 4)
    return (k + z * z / 2 - z * half) / (n + z * z)


def revealing_terms(docs: DataFrame, generalise: float, remove: float) -> DataFrame:
    """(digest, term, removed): terms of a text that disclose an entity it names.

    A term gives log(N p / n(e)) of information on an entity, of the log(N / n(e))
    that the entity carries; p is the share of the term's texts that name the
    entity.  Few texts prove little, so p is what ``surely`` leaves of
    n(t,e) / n(t): an entity named once is judged too, only more cautiously.
    All counts are of whole, distinct texts: a name in the heading goes with an
    address in the footer, and copies neither prove nor hide anything.
    """
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("digest"), "text")
    named = keep(named_entities(texts), "named-entities")
    copies = keep(texts.groupBy("digest").agg(F.count("*").alias("copies")), "text-copies")
    n = F.lit(float(max(2, copies.count())))
    # The copies of a text share one vote on its words.  The texts that have copies are
    # broadcast unless they are very many, so that no text is moved to find them.  Votes
    # are summed before they are shuffled.
    vote = 1 / F.coalesce("copies", F.lit(1))
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    terms = (texts.join(sized_broadcast(copies.where("copies > 1")), "digest", "left")
             .select(F.explode(words).alias("term"), vote.alias("vote")).groupBy("term")
             .agg(F.round(F.sum("vote")).alias("n_t")))
    # Entities that the same texts name are judged as one, so that a long list of
    # addresses costs no more than a single one.
    mentions = named.select("digest", F.explode("entities").alias("entity"))
    alike = mentions.groupBy("entity").agg(
        F.count("*").alias("n_e"), F.bit_xor("digest").alias("x"),
        F.bit_xor(F.xxhash64("digest")).alias("y")).select(
        "entity", "n_e", F.xxhash64("n_e", "x", "y").alias("group"))
    # An entity that every text names carries no information to disclose.
    groups = mentions.join(alike.where(F.col("n_e") < n), "entity") \
        .select("digest", "group", "n_e").distinct()

    def known(n_te: Column) -> Column:
        share = surely(n_te, F.greatest("n_t", n_te))
        return F.when(F.col("n_e") < n, F.log(n * share / F.col("n_e")) / F.log(n / F.col("n_e")))

    # Terms too common to disclose the entity even if all its texts hold them go first.
    together = keep(named.select("digest", F.explode("terms").alias("term")).join(terms, "term")
                    .join(groups, "digest").where(known(F.least("n_t", "n_e")) >= generalise),
                    "said-together")
    flagged = (together.groupBy("group", "term")
               .agg(F.count("*").alias("n_te"), F.first("n_t").alias("n_t"), F.first("n_e").alias("n_e"))
               .withColumn("known", known(F.col("n_te"))).where(F.col("known") >= generalise)
               .select("group", "term", (F.col("known") >= remove).alias("removed")))
    return together.select("digest", "group", "term").join(flagged, ["group", "term"]) \
        .groupBy("digest", "term").agg(F.max("removed").alias("removed"))


def sanitise(docs: DataFrame, generalise: float = 0.6, remove: float = 0.85) -> DataFrame:
    """Add ``clean``: a struct of the sanitised text and the spans it replaced.

    Personal data becomes a mark of its kind, such as [EMAIL].  In documents
    that name an entity, terms that the corpus shows to disclose at least
    ``generalise`` of it become [TERM], and from ``remove`` on they go.

    Null and empty texts give an empty text without spans.  Spans of different
    kinds may overlap; each is reported and the stretch is replaced once.
    A column ``clean`` of ``docs`` is replaced.
    """
    docs = docs.drop("clean")
    key, found = free_name(docs, "digest"), free_name(docs, "found_terms")
    terms = keep(revealing_terms(docs, generalise, remove).groupBy("digest")
                 .agg(F.collect_list(F.struct("term", "removed")).alias("terms")), "text-terms")

    def function(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.array([replaced(t or "", {x["term"]: x["removed"] for x in terms or ()})
                         for t, terms in zip(texts.to_pylist(), lists.to_pylist())], CLEAN_TYPE)

    clean = arrow_column(docs, function, CLEAN, "text", found)
    # Texts that can't hold personal data stay as they are and are not moved.
    maybe = F.coalesce(F.col("text").rlike(_MAYBE), F.lit(False))
    changed = (docs.where(maybe).withColumn(key, F.xxhash64("text"))
               .join(terms.toDF(key, found), key, "left").withColumn("clean", clean).drop(key, found))
    same = F.struct(F.coalesce("text", F.lit("")).alias("text"), F.from_json(
        F.lit("[]"), "array<struct<kind: string, start: int, end: int>>").alias("spans"))
    return changed.unionByName(docs.where(~maybe).withColumn("clean", same))


CLEAN = "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
CLEAN_TYPE = pa.struct([("text", pa.string()), ("spans", pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])


def replaced(text: str, terms: dict[str, bool]) -> dict:
    """``text`` without personal data and ``terms`` (whether each is removed)."""
    names = [*KINDS, "term", "removed"]
    spans = personal_data(text)
    if terms:
        spans += [(m.start(), 4 + terms[m[0].lower()], m.end()) for m in _TERM.finditer(text)
                  if m[0].lower() in terms]
        spans.sort()
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], "" if kind == 5 else f"[{names[kind].upper()}]"]
        at = max(at, end)
    return {"text": "".join([*out, text[at:]]),
            "spans": [{"kind": names[k], "start": s, "end": e} for s, k, e in spans]}


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, or terms that give it away.

    ``spans`` lists kind:start:end in code points; ``base_sha256`` is the digest
    of that list without the revealing terms.
    """
    docs = sanitise(read(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("clean.spans")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return docs.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(of(*KINDS)), 256).alias("base_sha256"), listed(spans).alias("spans"))
