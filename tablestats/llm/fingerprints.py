"""SimHash fingerprints of texts, and search for near ones by permuted block tables.

Every word votes on each of 128 bits with the matching bit of its hash; longer
words, which say more about a text, have more votes. Likeness of two texts is the
share of bits that agree. All of it is built-in column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablestats.llm.tables import partitions, stored

SPACES = r"[\x20\x09-\x0D]+"
BITS = 128
#: Two counters of 32 bits each in one long.
_PAIR = 0x0000000100000001


def _votes(word: Column) -> list[Column]:
    """Sums of the votes for each bit, two bits to a sum, and last the sum of all votes."""
    weight = F.when(word.isNull(), 0).otherwise(F.greatest(F.least(F.length(word), F.lit(16)) - 1, F.lit(1))).cast("long")
    halves = [F.col("_low"), F.col("_high")]
    sums = [F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_PAIR)) * weight).alias(f"v{i}_{k}")
            for i, h in enumerate(halves) for k in range(32)]
    return [*sums, F.sum(weight).alias("votes")]


def _bits(half: int) -> Column:
    """The 64 bits of one half: set where more than half of all votes are for it."""
    def bit(k: int) -> Column:
        both = F.col(f"v{half}_{k % 32}")
        lane = F.shiftrightunsigned(both, 32) if k >= 32 else both.bitwiseAND(F.lit(0xFFFFFFFF))
        return F.when(lane * 2 > F.col("votes"), F.shiftleft(F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long"))
    return reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(64)))


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of every text: `keys, low, high`, the fingerprint's two halves.

    `keys` tell the rows apart. A text without words, or null, has a fingerprint of zeros.
    """
    word = F.explode(F.concat(F.array(F.lit("")), F.split(F.coalesce("text", F.lit("")), SPACES)))
    words = texts.select(*keys, word.alias("word")).select(
        *keys, "word", F.xxhash64("word").alias("_low"), F.xxhash64("word", F.lit(1)).alias("_high"))
    counted = F.when(F.col("word") != "", F.col("word"))
    sums = words.groupBy(*keys).agg(*[c for c in _votes(counted)])
    return sums.select(*keys, F.coalesce(_bits(0), F.lit(0)).alias("low"), F.coalesce(_bits(1), F.lit(0)).alias("high"))


def distance(a_low: Column, a_high: Column, b_low: Column, b_high: Column) -> Column:
    return F.bit_count(a_low.bitwiseXOR(b_low)) + F.bit_count(a_high.bitwiseXOR(b_high))


def likeness(a_low: Column, a_high: Column, b_low: Column, b_high: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - distance(a_low, a_high, b_low, b_high) / F.lit(float(BITS))


def written(low: Column, high: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def _block_tables(rows: DataFrame, radius: int) -> DataFrame:
    """One row for each fingerprint and table; a table's key is one block of the permuted bits.

    Fingerprints that differ in `radius` bits agree in at least one of `radius + 1` blocks.
    """
    width = BITS // (radius + 1)
    def block(i: int) -> Column:
        at = i * width
        if at + width <= 64 or at >= 64:
            return F.shiftrightunsigned("low" if at < 64 else "high", at % 64).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        return F.shiftrightunsigned("low", at).bitwiseXOR(F.shiftleft("high", 64 - at).bitwiseAND(F.lit((1 << width) - 1)))
    return rows.select("*", F.posexplode(F.array(*map(block, range(radius + 1)))).alias("table", "block"))


def within_radius(queries: DataFrame, corpus: DataFrame, radius: int = 3) -> DataFrame:
    """All corpus fingerprints that differ from a query's in at most `radius` bits (1 or more).

    Both tables have `low, high`; equal fingerprints count once. Returns the
    distinct pairs as `low, high, near_low, near_high`.
    """
    near = _block_tables(corpus.select("low", "high").distinct(), radius).select(
        F.col("low").alias("near_low"), F.col("high").alias("near_high"), F.col("table").alias("t"), F.col("block").alias("b"))
    wanted = _block_tables(queries.select("low", "high").distinct(), radius)
    return (wanted.join(near, (F.col("table") == F.col("t")) & (F.col("block") == F.col("b"))
                        & (distance(F.col("low"), F.col("high"), F.col("near_low"), F.col("near_high")) <= radius))
            .select("low", "high", "near_low", "near_high").distinct())


def beside_next(documents: DataFrame) -> DataFrame:
    """Each document with the text that follows in descending order of `doc_id`: `part, place, doc_id, text, next_text`.

    The last document is followed by the first. `part, place` number the rows;
    `next_part, next_place` is the number of the row that follows. Rows are cut
    into ranges of `doc_id`, and each range also gets the first row of the next
    one, so every text moves once. Rows without `doc_id` come last.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n = partitions(rows)
    splits = rows.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10_000)).first()[0] if n > 1 else None
    splits = sorted(set(splits or []), reverse=True)
    table = F.array(*[F.lit(x).cast("long") for x in splits]) if splits else F.array().cast("array<bigint>")
    steps = [1 << k for k in range(len(splits).bit_length() - 1, -1, -1)]
    at = F.lit(0)
    part = F.aggregate(F.array(*map(F.lit, steps)), at, lambda low, s: F.when(
        (low + s <= len(splits)) & (F.try_element_at(table, low + s) > F.col("doc_id")), low + s).otherwise(low))
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text"), F.col("text")]
    placed = rows.withColumn("part", F.when(F.col("doc_id").isNull(), F.lit(len(splits))).otherwise(part).cast("int"))
    firsts = placed.groupBy("part").agg(F.max("doc_id").alias("first"))
    parts = sorted(firsts.collect())
    before = {p.part: parts[i - 1].part for i, p in enumerate(parts)}
    lead = F.create_map(*[F.lit(x) for p in parts for x in (p.part, p.first)]) if parts else F.create_map().cast("map<int,bigint>")
    earlier = F.create_map(*[F.lit(x) for p in before.items() for x in p]) if parts else F.create_map().cast("map<int,int>")
    is_first = F.col("doc_id").eqNullSafe(lead[F.col("part")])
    copies = F.array(F.struct(F.col("part"), F.lit(0).alias("copy")), F.when(is_first, F.struct(earlier[F.col("part")].alias("part"), F.lit(1).alias("copy"))))
    spread = placed.select("doc_id", "text", F.col("part").alias("own"), F.explode(F.array_compact(copies)).alias("to")).select("doc_id", "text", "own", "to.*")
    inside = Window.partitionBy("part").orderBy("copy", *order)
    return (spread.withColumns({"place": F.row_number().over(inside), "next_text": F.lead("text").over(inside), "next_copy": F.lead("copy").over(inside), "next_own": F.lead("own").over(inside)})
            .where("copy = 0").select("part", "place", "doc_id", "text", "next_text", F.col("next_own").alias("next_part"),
                                      F.when(F.col("next_copy") == 1, F.lit(1)).otherwise(F.col("place") + 1).alias("next_place")))
    

def compare_with_edits(documents: DataFrame, radius: int = 3, every: int = 50) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy has its last half (rounded down) replaced by the beginning of
    the next document in descending order of `doc_id`. `n_near` is, for documents whose
    `doc_id` is divisible by `every`, the number of documents (itself included)
    whose fingerprint lies within `radius` bits; for others it is null. Equal
    texts have equal fingerprints. One row comes back for each row given.
    """
    rows = beside_next(documents)
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half))
    keys = ["part", "place"]
    both = rows.select(*keys, F.explode(F.array(F.struct(F.lit(0).alias("edit"), F.col("text")), F.struct(F.lit(1).alias("edit"), edited.alias("text")))).alias("x")).select(*keys, "x.*")
    prints = stored(fingerprints(both, [*keys, "edit"]), "fingerprints")
    facts = rows.select(*keys, "doc_id", "next_part", "next_place", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"))
    own = prints.where("edit = 0").drop("edit")
    changed = prints.where("edit = 1").select(*keys, F.col("low").alias("e_low"), F.col("high").alias("e_high"))
    following = own.select(F.col("part").alias("next_part"), F.col("place").alias("next_place"), F.col("low").alias("n_low"), F.col("high").alias("n_high"))
    all_rows = stored(facts.join(own, keys).join(changed, keys).join(following, ["next_part", "next_place"]), "compared")
    sizes = all_rows.groupBy("low", "high").agg(F.count("*").alias("rows")).select(F.col("low").alias("near_low"), F.col("high").alias("near_high"), "rows")
    asked = F.pmod("doc_id", F.lit(every)) == 0
    near = (within_radius(all_rows.where(asked), all_rows, radius).join(sizes, ["near_low", "near_high"])
            .groupBy("low", "high").agg(F.sum("rows").alias("rows")))
    low, high = F.col("low"), F.col("high")
    return all_rows.join(near, ["low", "high"], "left").select(
        "doc_id", "n_chars", "edited_sha256", written(low, high).alias("fingerprint"),
        written(F.col("e_low"), F.col("e_high")).alias("edited_fingerprint"),
        likeness(low, high, F.col("e_low"), F.col("e_high")).alias("near_edited"),
        likeness(low, high, F.col("n_low"), F.col("n_high")).alias("near_next"),
        F.when(asked, F.col("rows")).alias("n_near"))
