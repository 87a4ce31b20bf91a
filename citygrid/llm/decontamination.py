"""Find benchmark questions in documents, also when their numbers, names or units were changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.texts import WORD_GAP, once, read_documents
from citygrid.session import materialize

WINDOW = 5
SIMILARITY = 0.8
# A window of placeholders alone says nothing about where it comes from.
LITERAL_WORDS = 2
# Benchmarks with more windows than this are joined by shuffle instead of being sent to every task.
BROADCAST_WINDOWS = 1_000_000
# Units of measure that may follow a number.
UNITS = ("%", "$", "€", "£", "kg", "g", "mg", "lb", "lbs", "oz", "km", "m", "cm", "mm", "mi", "mile", "miles",
         "ft", "feet", "inch", "inches", "l", "ml", "litres", "liters", "s", "sec", "seconds", "min", "minutes",
         "h", "hours", "days", "weeks", "months", "years", "dollars", "euros", "mph", "km/h")


def _escaped(unit: str) -> str:
    return unit.replace("$", r"\$")


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), WORD_GAP)


def plain(text: Column) -> Column:
    """The text lower-cased and without the punctuation that ends words."""
    return F.regexp_replace(F.lower(text), r"""(?=[.,;:!?"')])(?<=[\p{L}\p{N}>])[.,;:!?"')]+(?=\s|$)""", "")


def template(text: Column) -> Column:
    """The plain text with typed placeholders for numbers, units and names.

    A name is a capitalised word inside a sentence. Unless the text also has it in lower case, it
    is one where it starts a sentence, too. White space stays as it is, so the words of the
    template line up with those of the text.
    """
    inside = r"\p{Lu}(?<=[\p{Ll},;] \p{Lu})\p{Ll}+"
    found = F.array_except(F.transform(F.regexp_extract_all(text, F.lit(inside), F.lit(0)), F.lower), _words(text))
    replaced = F.regexp_replace(text, inside, "<name>")

    def at_starts(known: Column) -> Column:
        starts = F.concat(F.lit(r"(?<!\p{L})(?=\p{Lu})(?:"), F.array_join(F.transform(known, F.initcap), "|"), F.lit(r")(?!\p{L})"))
        return F.when(F.size(known) > 0, F.regexp_replace(replaced, starts, F.lit("<name>"))).otherwise(replaced)

    names = once(found, at_starts)
    numbers = F.regexp_replace(names, r"\d[\d.,:/]*", "<number>")
    units = F.regexp_replace(numbers, rf"(<number> ?)(?:{'|'.join(map(_escaped, UNITS))})(?!\p{{L}})", "$1<unit>")
    return plain(units)


def _windows(words: Column) -> Column:
    """A hash of every run of ``WINDOW`` words; null when there are fewer words.

    Each word is hashed once, and a window is the hash of its words' hashes.
    """
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return once(hashes, lambda own: F.when(F.size(own) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(own) - WINDOW),
        lambda i: F.xxhash64(*(F.get(own, i + k) for k in range(WINDOW))))))


def _both_windows(words: str, plain_words: str) -> Column:
    """The windows of the template, then those of the plain text, which find copies in any case.

    A plain window that the template has in the same place is null, since it would match the same,
    and a text without placeholders has no plain windows at all.
    """
    sides = F.struct(_windows(F.col(words)).alias("template"), _windows(F.col(plain_words)).alias("plain"))
    both = once(sides, lambda side: F.concat(side["template"], F.transform(
        side["plain"], lambda window, i: F.nullif(window, F.get(side["template"], i)))))
    return F.when(F.col(words) != F.col(plain_words), both).otherwise(_windows(F.col(words)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``window, item_id, item_at, kinds, item_words, item_windows`` for each telling window."""
    words = (benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string").alias("item_text"))
             .filter("item_text is not null").distinct()
             .select("item_id", _words(F.col("item_text")).alias("as_written"),
                     _words(plain(F.col("item_text"))).alias("plain"),
                     _words(template(F.col("item_text"))).alias("words")))
    cut = (words.select("*", F.posexplode(_both_windows("words", "plain")).alias("position", "window"))
           .withColumn("item_at", F.col("position") % (F.size("words") - WINDOW + 1)).dropDuplicates(["item_id", "as_written", "item_at", "window"])
           .withColumn("kinds", F.slice("words", F.col("item_at") + 1, WINDOW))
           .filter(F.size(F.filter("kinds", lambda w: ~_is_slot(w))) >= LITERAL_WORDS))
    totals = cut.groupBy("item_id").agg(F.countDistinct("item_at").alias("item_windows"))
    return cut.join(totals, "item_id").select(
        "window", "item_id", "item_at", "kinds", F.slice("as_written", F.col("item_at") + 1, WINDOW).alias("item_words"),
        "item_windows")


def _is_slot(word: Column) -> Column:
    return word.rlike("<(number|unit|name)>")


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Both sides become templates (see :func:`template`), whose five-word windows are hash-joined, as
    are those of the plain words. A
    pair is reported when at least ``similarity`` of the item's windows occur in the document and
    its slots are consistent: within one alignment of the two texts, a number, unit or name of the
    item stands for the same word of the document in at least ``similarity`` of the places.
    Returns ``doc_id, item_id, coverage, consistency``. Null texts and items without a telling
    window (fewer than five words, or placeholders only) match nothing. Rows that share an id count
    as one document.
    """
    items = materialize(benchmark_windows(benchmark))
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    windows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .withColumn("words", _words(template(F.col("text")))).withColumn("plain", _words(plain(F.col("text"))))
               .select("doc_id", "text", (F.size("words") - WINDOW + 1).alias("places"), _both_windows("words", "plain").alias("windows"))
               # Exploding a plain column is compiled together with the join, so that no window copies its text.
               # The outer form keeps Spark from testing the list's size first, which would compute it twice.
               .select("doc_id", "text", "places", F.posexplode_outer("windows").alias("position", "window"))
               .withColumn("at", F.col("position") % F.col("places")))
    found = materialize(windows.join(items, "window").select(
        "doc_id", "item_id", "item_at", "item_windows", (F.col("at") - F.col("item_at")).alias("shift"),
        F.arrays_zip("kinds", "item_words",
                     F.slice(_words(F.col("text")), F.col("at") + 1, WINDOW).alias("doc_words")).alias("slots"))
        .withColumn("slots", F.filter("slots", lambda s: _is_slot(s["kinds"]))).distinct())
    pair = ["doc_id", "item_id"]
    covered = (found.select(*pair, "item_windows", "item_at").distinct()
               .groupBy(*pair).agg((F.count("*") / F.max("item_windows")).alias("coverage"))
               .filter(F.col("coverage") >= similarity))
    consistent = (found.select(*pair, "shift", F.explode("slots").alias("slot"))
                  .groupBy(*pair, "shift", "slot.item_words", "slot.doc_words").agg(F.count("*").alias("n"))
                  .groupBy(*pair, "shift", "item_words").agg(F.max("n").alias("same"), F.sum("n").alias("all"))
                  .groupBy(*pair).agg((F.sum("same") / F.sum("all")).alias("consistency")))
    return (covered.join(consistent, pair, "left")
            .select(*pair, "coverage", F.coalesce("consistency", F.lit(1.0)).alias("consistency"))
            .filter(F.col("consistency") >= similarity))


def run_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents give away benchmark questions?"""
    return contaminated(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
