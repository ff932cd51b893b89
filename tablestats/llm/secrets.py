"""Find credentials in text: a trigram index narrows the search, regular expressions verify.

A rule's expression is turned into a Boolean query of the trigrams that every
match must hold. The inverted index has a list for each trigram that some query
asks for: the texts that hold it, as bitmaps over blocks of text numbers. These
lists are intersected and united as the queries say, block by block. What is left
are each rule's candidates, and only they are searched with the expression, where
they stand: no text is moved. A rule whose matches need no particular trigram
searches every text. All of it is built-in column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its `group` has at least `shortest` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Credentials with a fixed form of their own.
KNOWN_FORMS = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
)
RULES = BASE_RULES + KNOWN_FORMS

#: Text numbers in a block of the index: what one of Spark's bitmaps holds.
BLOCK_BITS = 15
#: Blocks of candidates that searches look up, at most. They take 4 KB for each rule with trigrams.
CANDIDATE_BLOCKS = 1024


def _required(items) -> tuple[set[str] | None, list[set[str]]]:
    """What a parsed expression demands of its matches, in lower case.

    First all texts it can match, if they are few, else nothing; then sets of
    texts, of each of which every match holds one.
    """
    texts, needed, whole = {""}, [], True
    for op, value in items:
        name, options = str(op), None
        if name == "LITERAL":
            options = {chr(value).lower()}
        elif name == "IN" and len(value) <= 8 and all(str(o) == "LITERAL" for o, _ in value):
            options = {chr(c).lower() for _, c in value}
        elif name == "SUBPATTERN":
            options, within = _required(value[3])
            needed += within
        elif name == "BRANCH":
            branches = [_required(b)[0] for b in value[1]]
            options = None if None in branches else set().union(*branches)
        elif name == "MAX_REPEAT":
            inner, within = _required(value[2])
            if value[0]:
                needed += within + ([inner] if inner else [])
            elif value[1] == 1 and inner:
                options = inner | {""}
        if options and len(texts) * len(options) <= 32:
            texts = {a + b for a, b in product(texts, options)}
        else:
            needed.append(texts)
            texts, whole = options or {""}, False
    return (texts, needed) if whole else (None, [*needed, texts])


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams that every match holds, lower case: all clauses hold, each by one of its alternatives.

    An empty list means that the expression asks for no trigram.
    """
    whole, needed = _required(re._parser.parse(pattern))
    clauses = []
    for texts in needed + [whole or set()]:
        grams = {frozenset(t[i: i + 3] for i in range(len(t) - 2)) for t in texts}
        if grams and all(grams):
            clauses.append([a for a in grams if not any(b < a for b in grams)])
    return clauses


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end of the rule's matches, in characters, leftmost first and without overlap."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    pieces = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                          F.transform(found, F.length).alias("size"), F.transform(judged, F.length).alias("judged"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + F.coalesce(piece["size"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["judged"] >= rule.shortest, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.when(F.exists(judged, lambda x: F.length(x) >= rule.shortest), F.aggregate(pieces, start, step, lambda x: x["spans"])).otherwise(none)


def _numbered(spans: Column, rule: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rule).alias("rule"), s["end"].alias("end")))


def inverted_index(documents: DataFrame, trigrams: Sequence[str], number: Column) -> DataFrame:
    """The texts that hold each trigram, whatever the case: `block, trigram, texts`, a bitmap per block of numbers."""
    low = documents.select(number.alias("number"), F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    postings = low.select(F.shiftright("number", BLOCK_BITS).alias("block"), (F.col("number") % (1 << BLOCK_BITS)).alias("at"), F.explode(held).alias("trigram"))
    # All lists of a block meet in one task, so that the queries need no further shuffle.
    return postings.repartition("block").groupBy("block", "trigram").agg(F.bitmap_construct_agg("at").alias("texts"))


def candidates(index: DataFrame, queries: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """The texts that fulfil each query, as `block, kind, texts`: lists are intersected for each alternative, united for each clause, and clauses intersected."""
    terms = [(kind, len(clauses), c, a, len(grams), gram) for kind, clauses in queries.items()
             for c, alternatives in enumerate(clauses) for a, grams in enumerate(alternatives) for gram in sorted(grams)]
    asked = index.sparkSession.createDataFrame(terms, "kind string, clauses int, clause int, alternative int, grams int, trigram string")
    whole = lambda rows, keys, size: (rows.groupBy("block", *keys, size).agg(F.bitmap_and_agg("texts").alias("texts"), F.count("*").alias("lists"))
                                      .where(F.col("lists") == F.col(size)).drop("lists", size))
    alternatives = whole(index.join(F.broadcast(asked), "trigram"), ["kind", "clauses", "clause", "alternative"], "grams")
    clauses = alternatives.groupBy("block", "kind", "clauses", "clause").agg(F.bitmap_or_agg("texts").alias("texts"))
    return whole(clauses, ["kind"], "clauses")


def _has(texts: Column, at: Column) -> Column:
    """Whether a bitmap has a bit set; no bitmap has none."""
    byte = F.conv(F.hex(F.substring(texts, F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `spans`: where each document holds secrets, as an array of `kind, start, end`.

    Offsets count characters from 0 and exclude the end. Spans are ordered by
    start, then by the order of `rules`. Spans of different kinds may overlap.
    Every row comes back with all its columns; a null or empty text has no spans.

    Texts are numbered by a hash, with four numbers or more for each document. Texts that share a
    number are candidates together, which costs a search and changes no result. The candidates
    are sent to all tasks, folded into `CANDIDATE_BLOCKS` blocks if there are more.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    grams = sorted({g for clauses in queries.values() for a in clauses for s in a for g in s})
    bits = max(BLOCK_BITS, (4 * documents.count()).bit_length())
    number = F.xxhash64("text").bitwiseAND(F.lit((1 << bits) - 1))
    block = lambda of: of % CANDIDATE_BLOCKS
    marks = (candidates(inverted_index(documents, grams, number), queries)
             .groupBy(block(F.col("block")).alias("_block"), "kind").agg(F.bitmap_or_agg("texts").alias("texts"))
             .groupBy("_block").agg(F.map_from_entries(F.collect_list(F.struct("kind", "texts"))).alias("_candidates")))
    found = []
    for at, rule in enumerate(rules):
        spans = _numbered(_spans(F.col("text"), rule), at)
        if rule.kind in queries:
            spans = F.when(_has(F.col("_candidates")[rule.kind], number % (1 << BLOCK_BITS)), spans)
        found.append(F.coalesce(spans, F.array().cast("array<struct<start:int,rule:int,end:int>>")))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return (documents.join(F.broadcast(marks), block(F.shiftright(number, BLOCK_BITS)) == F.col("_block"), "left")
            .withColumn("spans", F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(
                F.element_at(kinds, s["rule"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
            .select(*[documents[c] for c in documents.columns if c != "spans"], "spans"))


def redact_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[secret]") -> DataFrame:
    """The same documents with every secret in `text` replaced by `mask`; other texts stay as they are."""
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mask))).otherwise(done["out"]).alias("out"))

    cleaned = F.aggregate("spans", start, step, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text))))
    others = [c for c in documents.columns if c != "text"]
    found = find_secrets(documents.select("doc_id", "text", F.struct(*others).alias("row")), rules)
    masked = F.when(F.size("spans") > 0, cleaned).otherwise(text)
    return found.select(*[masked.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])


def secret_report(found: DataFrame) -> DataFrame:
    """Counts, and digests of all base spans, of a table with `spans`."""
    base = [r.kind for r in BASE_RULES]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
