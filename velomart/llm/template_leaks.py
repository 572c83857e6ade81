"""Benchmark questions found in documents, also when their names and numbers were changed.

Texts become templates: names, numbers and units turn into typed placeholders.
Every window of a document's template is joined by hash with those of the
benchmark.  Where one agrees, the two templates are laid over each other there
and compared word by word.  A re-parameterised question puts one new value in
place of each old one throughout, so placeholders count only if their values
map one to one, or are equal.  Any two lists of numbers do that, so ordinary
words must agree as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.common import documents, free_name, stored

#: Template words in a window.  Shorter items have one window of their own length.
WINDOW = 8
#: Words that must agree in one stretch, or this share of an item that is shorter.
WORDS, SHARE = 12, 0.7
#: Ordinary words that must agree where values were changed.
ORDINARY = 3
#: Benchmark windows that are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000

#: Words that open sentences and are no names.
OPENERS = (
    "The|An|This|That|These|Those|There|Here|It|Its|He|She|They|We|You|His|Her|Their|Our|Your|My|If|When|While|Where|What|Which|Who|Whom"
    "|Whose|Why|How|Is|Are|Was|Were|Do|Does|Did|Has|Have|Had|Can|Could|Should|Would|In|On|At|By|For|From|To|Of|With|Without|After|Before"
    "|During|Under|Over|Between|Each|Every|All|Some|Any|No|Not|One|Two|Three|Then|Now|So|But|And|Or|As|Let|Find|Given|Suppose|Assume"
    "|Calculate|Compute|Determine|Solve|Explain|Describe|Write|Choose|Select|Name|List"
    "|Der|Die|Das|Ein|Eine|Wie|Was|Wer|Wo|Wann|Warum|Welche[rs]?|Wenn|Es|Er|Sie|Wir|Im|Am"
    "|Le|La|Les|Un|Une|Il|Elle|Ils|Elles|Que|Quel(?:le)?s?|Qui|Comment|Combien|Si|Dans|El|Los|Las|Una|Qué|Cuál|Cuántos|Cuántas|Cómo|En"
)
#: A capitalised word, wherever it stands, and units of measure and money after a number.
NAME = rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{OPENERS})(?!\p{{L}}))(\p{{Lu}}\p{{Ll}}+)"
UNIT = (
    r"(\p{Nd}) ?(%|kg|g|mg|lb|lbs|oz|km|m|cm|mm|mi|miles?|ft|feet|inch|inches|l|ml|litres?|liters?|gallons?|s|sec|seconds?"
    r"|min|minutes?|h|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|degrees?|meters?|metres?|kilometers?|grams?)\b"
)
WORD = r"[@~]?\p{L}+|\p{N}+(?:[.,]\p{N}+)*"


def _with_template(texts: DataFrame) -> DataFrame:
    """``texts`` with its ``words`` (names marked @, units ~) and the ``template`` they make."""
    marked = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), NAME, "@$1"), UNIT, "$1 ~$2")
    slot = lambda word: F.when(word.startswith("@"), "@").when(word.startswith("~"), "%").when(word.between("0", "9~"), "0")
    words = texts.withColumn("words", F.regexp_extract_all(F.lower(marked), F.lit(WORD), F.lit(0))).drop("text")
    return words.withColumn("template", F.transform("words", lambda word: F.coalesce(slot(word), word)))


def _windows(templates: DataFrame, lengths: list[Column], place: str) -> DataFrame:
    """A hash for each run of ``lengths`` words, with its ``place``.

    A run of placeholders alone is hashed by its values, as it agrees with any
    table of numbers.  Placeholders sort up to @, ordinary words after it.
    """

    def hashed(length: Column) -> Column:
        starts = F.slice(F.sequence(F.lit(0), F.size("template")), F.lit(1), F.greatest(F.size("template") - length + 1, F.lit(0)))
        run = lambda array, at: F.slice(array, at + 1, length)
        telling = lambda at: F.when(F.array_max(run("template", at)) > "@", run("template", at)).otherwise(run("words", at))
        return F.transform(starts, lambda at: F.struct(at.alias(place), F.xxhash64(telling(at)).alias("window")))

    return templates.select(templates.columns[0], F.inline(F.concat(*map(hashed, lengths))))


def _laid_over() -> Column:
    """Each word of the item beside the document's word at its place."""
    there = lambda array, i: F.when(i + F.col("shift") >= 0, F.get(F.col(array), i + F.col("shift")))
    return F.transform(
        "item_template",
        lambda kind, i: F.struct(
            i.alias("at"),
            (kind <= "@").alias("slot"),
            (kind == "0").alias("number"),
            F.coalesce(kind == there("template", i), F.lit(False)).alias("same"),
            F.get("item_words", i).alias("old"),
            there("words", i).alias("new"),
        ),
    )


def _stretch() -> Column:
    """``first`` and ``last`` place of the stretch that agrees best: the most words, with at least ``SHARE`` of them the same."""
    gain = lambda word: F.when(word["same"], 1 - SHARE).otherwise(-SHARE)
    state = lambda total, start, best, first, last: F.struct(
        total.alias("total"), start.alias("start"), best.alias("best"), first.alias("first"), last.alias("last")
    )

    def extended(so_far: Column, word: Column) -> Column:
        fresh = so_far["total"] <= 0
        total, start = F.when(fresh, gain(word)).otherwise(so_far["total"] + gain(word)), F.when(fresh, word["at"]).otherwise(so_far["start"])
        better = total > so_far["best"]
        pick = lambda new, name: F.when(better, new).otherwise(so_far[name])
        return state(total, start, pick(total, "best"), pick(start, "first"), pick(word["at"], "last"))

    zero, none = F.lit(0.0), F.lit(0)
    return F.aggregate("laid", state(zero, none, zero, none, none), extended)


def _with_agreement(both: DataFrame) -> DataFrame:
    """``agree`` (words that agree), ``changed`` (values that differ) and whether that makes a ``leak``."""
    count = lambda array, test: F.size(F.filter(array, test))
    both = both.withColumn("laid", _laid_over()).withColumn("stretch", _stretch())
    both = both.withColumn("inside", F.filter("laid", lambda word: word["at"].between(F.col("stretch.first"), F.col("stretch.last"))))
    both = both.withColumn("pairs", F.transform(F.filter("inside", lambda w: w["same"] & w["slot"]), lambda w: F.struct(w["old"], w["new"])))
    kinds = F.size(F.array_distinct("pairs"))
    one_to_one = (kinds == F.size(F.array_distinct("pairs.old"))) & (kinds == F.size(F.array_distinct("pairs.new")))
    both = both.withColumn("changed", count("pairs", lambda pair: pair["old"] != pair["new"]))
    both = both.withColumn("agree", count("inside", lambda w: w["same"]) - F.when(one_to_one, 0).otherwise(F.col("changed")))
    # An equal name says as much as an ordinary word; an equal number may be chance.
    ordinary = count("inside", lambda w: w["same"] & ~w["number"] & (w["old"] == w["new"]))
    wanted = F.greatest(F.lit(ORDINARY), F.ceil(F.least(F.lit(WINDOW), count("laid", lambda w: ~w["slot"])) * SHARE))
    in_proportion = count("inside", lambda w: w["same"] & ~w["slot"]) >= count("inside", lambda w: ~w["slot"]) * SHARE
    enough = F.col("agree") >= F.least(F.lit(WORDS), F.ceil(F.size("laid") * SHARE))
    copied = F.forall("laid", lambda w: w["same"] & (w["old"] == w["new"]))
    return both.withColumn("leak", copied | (enough & (ordinary >= wanted) & in_proportion))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``same_words``, ``item_words`` and ``changed_values`` of every leak.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  A pair comes once, where most words agree.  Null and empty texts
    match nothing.  A document with a null ``doc_id`` is judged like any other.
    Repeated rows give one result.
    """
    items = stored(_with_template(benchmark.select("item_id", "text")).distinct(), "benchmark-templates")
    items = items.where(F.size("template") > 0)
    wanted = _windows(items, [F.least(F.size("template"), F.lit(WINDOW))], "item_place").distinct()
    wanted = stored(wanted, "benchmark-windows")
    short = items.select(F.size("template").alias("length")).where(F.col("length") < WINDOW).distinct().collect()
    lengths = [F.lit(WINDOW), *(F.lit(row["length"]) for row in short)]
    small = wanted.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    found = _windows(_with_template(docs.select("doc_id", "text")), lengths, "place")
    found = found.join(F.broadcast(wanted) if small else wanted, "window")
    places = stored(found.select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct(), "candidates")
    hits = places.select(F.col("doc_id").alias("_doc_id"), "item_id", "shift")
    texts = docs.select("doc_id", "text")
    # Only documents with a candidate are made into templates again.
    texts = _with_template(texts.join(hits.select("_doc_id").distinct(), F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left_semi"))
    renamed = items.select("item_id", F.col("words").alias("item_words"), F.col("template").alias("item_template"))
    both = texts.join(hits, F.col("doc_id").eqNullSafe(F.col("_doc_id"))).join(renamed, "item_id")
    both = _with_agreement(both).where("leak")
    best = F.max(F.struct(F.col("agree").alias("same_words"), F.size("item_template").alias("item_words"), F.col("changed").alias("changed_values")))
    return both.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Leaks of the ``benchmark`` table into all documents."""
    return benchmark_leaks(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item, columns as they were."""
    leaked = free_name(docs, "_leaked")
    ids = benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias(leaked)).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids[leaked]), "left_anti")
