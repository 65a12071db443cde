"""Benchmark questions inside training documents, also with other numbers, names and units.

Texts become templates: numbers, names (capitalised words inside a sentence) and units of
measure turn into typed placeholders. Template windows of benchmark and documents are joined by
hash. For each match the item is laid over the document there; it has leaked when a long enough
stretch of template words agrees in which slots are consistent, that is, each value of the item
stands for one value in the document. Slots outside the stretch don't matter.

Only every window length-th window of a document is hashed against all windows of the items:
a common run of twice the length holds one of them wherever it begins.

A template says too little about items that are very short or mostly numbers. They count as
leaked where a document holds exactly their words, one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.operators.joins import broadcast_if_small

#: Common template words that make a leak; a shorter item must agree but for its first word.
LEAST_RUN = 12
#: Items of fewer words, or of less text than the next figure, are found by their exact words only.
LEAST_ITEM = 8
#: Of the run, so many words must be text and not placeholders.
LEAST_LITERAL = 6
UNITS = ["mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "hours", "minutes", "seconds", "days", "weeks", "years",
         "miles", "feet", "inches", "pounds", "ounces", "dollars", "cents", "euros", "percent", "degrees", "%", "$", "€"]
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
SLOT = "<(number|name|unit)>"


def words_of(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")), " ")


def template(text: Column) -> Column:
    """The text with placeholders; it has the same words apart from them."""
    units = "|".join(r"\Q" + u + r"\E" for u in sorted(UNITS, key=len, reverse=True))
    out = F.regexp_replace(text, r"\d+(?:[.,]\d+)*", NUMBER)
    out = F.regexp_replace(out, r"(?<=[\p{Ll},;][\x20\n])\p{Lu}\p{L}*", NAME)
    return F.lower(F.regexp_replace(out, rf"(?<={NUMBER} ?)(?:{units})(?!\p{{L}})", UNIT))


def _window_length(words: Column) -> Column:
    return F.when(F.size(words) >= 12, 6).otherwise(4)


def exact_copies(source: DataFrame, items: DataFrame) -> DataFrame:
    """(doc, item, run_words, changed) where a document (doc, text) has all words of an item (item, plain) in a row.

    Documents are searched for the first words of the items, up to three, and the rest is compared there.
    """
    items = items.withColumn("length", F.least(F.size("plain"), F.lit(3)))
    lengths = sorted(row["length"] for row in items.select("length").distinct().collect())  # 3 at most
    heads = items.select("item", "plain", "length", F.xxhash64(F.slice("plain", 1, F.col("length"))).alias("hash"))
    places = source.select("doc", words_of(F.col("text")).alias("words"))
    found = None
    for length in lengths:
        starts = F.sequence(F.lit(0), F.size("words") - length)
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice("words", i + 1, F.lit(length))))
        at = places.where(F.size("words") >= length).select("doc", "words", F.posexplode(hashes).alias("place", "hash"))
        hits = at.join(broadcast_if_small(heads.where(F.col("length") == length)), "hash")
        hits = hits.where(F.slice("words", F.col("place") + 1, F.size("plain")) == F.col("plain"))
        part = hits.select("doc", "item", F.size("plain").alias("run_words"), F.lit(False).alias("changed")).distinct()
        found = part if found is None else found.unionByName(part)
    return found


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and item it holds: both keys, run_words and changed.

    ``run_words`` is the longest such stretch, ``changed`` tells that slots in it have other values.
    Null and empty texts hold nothing; repeated rows of either table count once. Other columns
    are not read, and no row is returned for a clean document.
    """
    source = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("text is not null")
    items = benchmark.select(F.col(item_key).alias("item"), words_of(F.col(item_text)).alias("plain"), words_of(template(F.col(item_text))).alias("form"))
    items = items.where("item is not null and size(plain) > 0 and plain[0] != ''").distinct()
    telling = (F.size("plain") >= LEAST_ITEM) & (F.size(F.filter("form", lambda w: ~w.rlike(SLOT))) >= LEAST_LITERAL)
    brief = items.where(~telling).select("item", "plain")
    items = items.where(telling).withColumn("length", _window_length(F.col("form")))
    windows = items.select("item", "length", F.explode(F.sequence(F.lit(0), F.size("form") - F.col("length"))).alias("at"), "form").select(
        "item", "at", "length", F.xxhash64(F.slice("form", F.col("at") + 1, F.col("length"))).alias("hash"))
    lengths = [row["length"] for row in items.select("length").distinct().collect()]  # 4 and 6 at most
    forms = source.select("doc", words_of(template(F.col("text"))).alias("form"))

    def blocks(length: int) -> Column:
        count = F.floor(F.size("form") / length).cast("int")
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(
            (i * length).alias("place"), F.lit(length).alias("length"), F.xxhash64(F.slice("form", i * length + 1, F.lit(length))).alias("hash"))))

    none = F.array().cast("array<struct<place: int, length: int, hash: bigint>>")
    every = F.concat(none, *(F.coalesce(blocks(n), none) for n in lengths))
    hits = forms.select("doc", F.explode(every).alias("b")).select("doc", "b.*").join(broadcast_if_small(windows), ["hash", "length"])
    hits = hits.select("doc", "item", (F.col("place") - F.col("at")).alias("shift")).distinct()

    # Lay the item over the document: words before or after the text agree with nothing.
    laid = hits.join(broadcast_if_small(items), "item")
    laid = source.join(laid, "doc").select("doc", "item", "shift", "plain", "form", words_of(F.col("text")).alias("doc_plain"), words_of(template(F.col("text"))).alias("doc_form"))
    head, size = F.greatest(-F.col("shift"), F.lit(0)), F.size("form")
    cut = lambda words: F.concat(F.array_repeat(F.lit(None).cast("string"), head), F.slice(words, F.greatest(F.col("shift"), F.lit(0)) + 1, size - head))
    laid = laid.select("doc", "item", F.size("form").alias("n"), F.arrays_zip("plain", "form", cut(F.col("doc_plain")).alias("there"), cut(F.col("doc_form")).alias("there_form")).alias("pairs"))
    pairs = F.transform("pairs", lambda p: F.when(p["form"] == p["there_form"], F.struct(p["plain"].alias("a"), p["there"].alias("b"), p["form"].alias("form"))))
    laid = laid.select("doc", "item", "n", pairs.alias("pairs")).withColumn("slots", F.filter(
        F.transform("pairs", lambda p, i: F.struct(i.alias("at"), p["a"].alias("a"), p["b"].alias("b"), p["form"].alias("form"))), lambda s: s["form"].rlike(SLOT)))
    # The first place from which a stretch can reach over each word: past unlike words and past the same value with another meaning.
    other = lambda p, i: F.filter("slots", lambda s: (s["at"] < i) & (s["a"] == p["a"]) & (s["b"] != p["b"]))
    opens = F.transform("pairs", lambda p, i: F.when(p.isNull(), i + 1).when(
        p["form"].rlike(SLOT), F.coalesce(F.array_max(F.transform(other(p, i), lambda s: s["at"] + 1)), F.lit(0))).otherwise(0))
    least = F.least(F.lit(LEAST_RUN), F.col("n") - 1)
    stretches = F.aggregate(
        F.concat(opens, F.array(F.col("n") + 1)),
        F.expr("cast(named_struct('at', 0, 'start', 0, 'found', array()) as struct<at: int, start: int, found: array<struct<size: int, start: int>>>)"),
        lambda s, o: F.struct((s["at"] + 1).alias("at"), F.greatest(s["start"], o).alias("start"), F.when(
            (o > s["start"]) & (s["at"] - s["start"] >= least),
            F.concat(s["found"], F.array(F.struct((s["at"] - s["start"]).alias("size"), s["start"].alias("start"))))).otherwise(s["found"]).alias("found")),
        lambda s: s["found"])
    inside = lambda r: F.filter("slots", lambda s: (s["at"] >= r["start"]) & (s["at"] < r["start"] + r["size"]))
    best = F.array_max(F.filter("stretches", lambda r: r["size"] - F.size(inside(r)) >= LEAST_LITERAL))
    held = laid.withColumn("stretches", stretches).where(F.size("stretches") > 0).withColumn("best", best).where("best is not null").select(
        "doc", "item", F.col("best.size").alias("run_words"), inside(F.col("best")).alias("slots"))
    changed = F.exists("slots", lambda s: s["a"] != s["b"])
    out = held.groupBy("doc", "item").agg(F.max("run_words").alias("run_words"), F.min(changed).alias("changed"))
    if not brief.isEmpty():
        out = out.unionByName(exact_copies(source, brief))
    return out.withColumnsRenamed({"doc": key, "item": item_key})
