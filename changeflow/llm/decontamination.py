"""Documents that quote a benchmark question, even one with other numbers, names or units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.blocks import stored
from changeflow.operators.joins import bounded

#: Words in a window. A shorter question is one window as a whole.
WINDOW = 8
#: Percent of a question's words that must stand in the document, in place.
PERCENT = 80
UNITS = ("mm cm m km mg g kg t ml l s min h kb mb gb inch inches foot feet yard yards mile miles ounce ounces pound pounds "
         "gallon gallons meter meters metre metres kilometer kilometers gram grams kilogram kilograms liter liters litre "
         "litres second seconds minute minutes hour hours day days week weeks month months year years percent dollar "
         "dollars euro euros cent cents").split()
#: Windows of a question that may be broadcast: 16 bytes each.
BROADCAST_WINDOWS = 2_000_000


def plain_text(text: Column, join_names: bool = False) -> Column:
    """Runs of letters and digits with one space between them; a point or comma inside a number belongs to it.

    With ``join_names``, neighbouring words with a capital are one, joined by underscores.
    """
    plain = F.trim(F.regexp_replace(text, r"(?:[^\p{L}\p{N}.,]|[.,](?![0-9]))+", " "))
    return F.regexp_replace(plain, r"(?<![^ ])([\p{Lu}\p{Lt}][^ ]*+) (?=[\p{Lu}\p{Lt}])", "$1_") if join_names else plain


def slot(word: Column) -> Column:
    """The placeholder of a word's type, or null for a plain word."""
    first = F.substring(word, 1, 1)
    # Most words begin with a small letter from a to z, which a comparison tells without cutting the word.
    return (F.when((word >= "0") & (word < ":"), "<number>").when(word.isin(UNITS), "<unit>")
            .when(((word < "a") | (word >= "{")) & (first != F.lower(first)), "<name>"))


def read_twice(texts: DataFrame) -> DataFrame:
    """``texts`` (an id and ``text``) as (id, small, said), each text's words in two readings.

    In the first reading a run of names is one word, so that 'New York' can stand for 'Paris'. The second is in small
    letters and has no names, so that it finds quotes in other letters.
    """
    key = texts.columns[0]
    # The cleaned texts are columns of their own, as ``explode`` would build them anew for each use.
    plain = texts.select(key, plain_text(F.col("text"), True).alias("named"), plain_text(F.lower("text")).alias("small"))

    def words(plain: str) -> Column:
        return F.when(F.col(plain) != "", F.split(plain, " ")).otherwise(F.array().cast("array<string>")).alias("said")

    both = plain.select(key, F.explode(F.array(F.struct(F.lit(False).alias("small"), words("named")),
                                               F.struct(F.lit(True).alias("small"), words("small")))).alias("r"))
    return both.select(key, "r.small", "r.said")


def windows(read: DataFrame, sizes: list[int]) -> DataFrame:
    """(id, small, at, hash) of every window of each of ``sizes`` words, and of the shorter ones at a text's end."""
    key = read.columns[0]
    names = read.select(key, "small", F.transform("said", lambda w: F.xxhash64(F.coalesce(slot(w), w))).alias("names"))
    # One row for each place: reading a few neighbours from the array there is far cheaper than cutting it into arrays.
    places = names.select(key, "small", "names", F.explode(F.sequence(F.lit(0), F.size("names"))).alias("at")).where(F.col("at") < F.size("names"))
    hashes = [F.xxhash64("small", *(F.get("names", F.col("at") + i) for i in range(size))) for size in sizes]
    return places.select(key, "small", "at", F.explode(F.array(*hashes)).alias("hash") if len(hashes) > 1 else hashes[0].alias("hash"))


def _same(asked: Column, said: Column) -> Column:
    return F.coalesce((asked["word"] == said["word"]) | (F.lower(asked["said"]) == F.lower(said["said"])), F.lit(False))


def aligned(hits: DataFrame) -> DataFrame:
    """``hits`` with ``pairs``: for each word of ``asked`` its partner in ``heard``, or null.

    ``heard`` begins ``room`` words before the place of the hit. Words that were added or left out shift the rest,
    so each word takes the offset at which most of the words around it agree too, the nearest one if several do.
    """
    agree = F.transform(F.sequence(F.lit(0), 2 * F.col("room")),
                        lambda k: F.transform("asked", lambda q, j: _same(q, F.get("heard", j + k)).cast("int")))

    def partner(agree: Column, asked: Column, j: Column) -> Column:
        def at(own: Column, k: Column) -> Column:
            first = F.greatest(j - 2, F.lit(0))
            near = F.aggregate(F.slice(own, first + 1, j + 3 - first), F.lit(0), lambda total, x: total + x)
            away = F.abs(k - F.col("room"))
            return F.when((F.get(own, j) == 1) & ((away == 0) | (near > 2)), F.struct(
                near.alias("near"), (-away).alias("away"), F.get("heard", j + k)["said"].alias("said")))

        best = F.array_max(F.transform(agree, at))
        edge = (j == 0) | (j == F.size("asked") - 1)
        return F.when(best.isNotNull(), F.struct(
            F.lower(asked["said"]).alias("asked"), F.lower(best["said"]).alias("said"), slot(asked["said"]).isNotNull().alias("typed"),
            (edge & best["said"].contains("_")).alias("open")))

    # The outer function holds ``agree``, which would otherwise be built anew for each word.
    return hits.withColumn("pairs", F.transform(F.array(agree), lambda a: F.transform("asked", lambda q, j: partner(a, q, j)))[0])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, at, n_words): where a document holds a question of the benchmark.

    Takes (doc_id, text) and (item_id, text). All windows of word templates are joined by hash. At each
    place they suggest, the whole question is aligned with the document: ``PERCENT`` of its words must agree
    as templates or but for their case, and a number, name or unit that the question repeats must stand for the
    same one throughout. ``at`` and ``n_words`` count a run of names as one word where names may differ.

    A question or quote without any plain word must agree literally. Null and empty texts match nothing,
    nor do rows without an id. Repeated rows give one result.
    """
    items = read_twice(benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")))
    sizes = [r["n"] for r in items.select(F.least(F.size("said"), F.lit(WINDOW)).alias("n")).where("n > 0").distinct().collect()]
    # A short question is one window; a longer one has windows of full length only.
    whole = items.select("item_id", "small", F.greatest(F.size("said") - WINDOW, F.lit(0)).alias("last"))
    asked = windows(items, [WINDOW]).join(whole, ["item_id", "small"]).where("at <= last").drop("last").distinct()
    asked, _ = bounded(asked.withColumnRenamed("at", "item_at"), BROADCAST_WINDOWS)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    hits = stored(
        windows(read_twice(texts), sorted(sizes) or [WINDOW]).join(asked, ["small", "hash"])
        .select("doc_id", "item_id", "small", (F.col("at") - F.col("item_at")).alias("at")).distinct(), "benchmark-hits")

    def worded(read: DataFrame, name: str) -> DataFrame:
        return read.select(read.columns[0], "small", F.transform(
            "said", lambda w: F.struct(F.coalesce(slot(w), w).alias("word"), w.alias("said"))).alias(name))

    held = texts.join(hits.select("doc_id").distinct(), "doc_id", "left_semi")
    size = F.size("asked")
    room = F.greatest(F.lit(1), F.floor(size * (100 - PERCENT) / 100).cast("int"))
    # ``explode`` of one array keeps the filters below from building it anew for each use.
    # Where the question begins before the document does, the missing words are nulls.
    early = F.greatest(F.col("room") - F.col("at"), F.lit(0))
    laid = aligned(
        worded(read_twice(held), "told").join(hits, ["doc_id", "small"]).join(worded(items, "asked"), ["item_id", "small"])
        .withColumn("room", room)
        .select("doc_id", "item_id", "at", "asked", "room", F.explode(F.array(F.concat(
            F.array_repeat(F.lit(None).cast("struct<word:string,said:string>"), early),
            F.slice("told", F.greatest(F.col("at") - F.col("room"), F.lit(0)) + 1, F.greatest(size + 2 * F.col("room") - early, F.lit(0)))))).alias("heard")))
    laid = laid.select("doc_id", "item_id", "at", size.alias("n_words"), F.explode(F.array(F.filter("pairs", lambda p: p.isNotNull()))).alias("same"))
    slots = F.array_distinct(F.transform(F.filter("same", lambda p: p["typed"] & ~p["open"]), lambda p: F.struct(p["asked"], p["said"])))
    steady = F.size(F.array_distinct(F.transform(slots, lambda p: p["asked"]))) == F.size(slots)
    worded_alike = F.exists("same", lambda p: ~p["typed"]) | F.forall("same", lambda p: p["asked"] == p["said"])
    return laid.where(steady & worded_alike & (100 * F.size("same") >= PERCENT * F.col("n_words"))).select(
        "doc_id", "item_id", "at", "n_words").distinct()


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a question of the benchmark."""
    return docs.join(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document that holds benchmark questions, with their ids."""
    docs, items = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_matches(docs, items).groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
