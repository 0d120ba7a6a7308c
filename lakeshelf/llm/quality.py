"""Judge documents by how far their letters and words stray from their language.

Base rules drop very short and very repetitive texts.  For the others, two
histograms are compared with those of the document's language by the
Jensen-Shannon distance: what kinds of characters the text consists of, and how
often the most common words of the language occur.  The references are counted
over all documents that pass the base rules, half of the weight of each lying
on the typical document, so that a few long texts do not set the norm.

Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.llm.frames import stored
from lakeshelf.plans.inputs import read_table

#: Characters of each kind; the others, such as small Latin letters, count together.
CHARACTER_KINDS = {"capital": r"\p{Lu}", "sentence": r"[.,;:!?'\x22()-]", "symbol": r"[#*$%&|<>=_~^+@/\\{}\[\]]", "digit": r"\p{Nd}",
                   "script": r"[\p{L}&&[^\p{IsLatin}\p{Lu}]]"}
COMMON_WORDS = 10
_WHITE = " \t\n\x0b\x0c\r"
WINDOW = 5


def common_words(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The words in small letters that most documents of each language hold, most frequent first.

    All documents count, each once for a word, so that no single text can put its own words in.
    """
    words = F.array_distinct(F.split(F.col(text), r"[\x20\x09-\x0D]+"))
    found = (docs.select(F.col(lang).alias("of_lang"), F.explode(words).alias("word")).where(F.col("word").rlike(r"^[\p{L}&&[^\p{Lu}]]+$"))
             .groupBy("of_lang", "word").agg(F.count(F.lit(1)).alias("documents")))
    frequent_first = Window.partitionBy("of_lang").orderBy(F.desc("documents"), "word")
    return (found.withColumn("place", F.row_number().over(frequent_first)).where(F.col("place") <= COMMON_WORDS)
            .groupBy("of_lang").agg(F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("known")))


def measure(docs: DataFrame, common: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts for each document: words, symbols, repeats, kinds of characters and ``common`` words of its language.

    A null text counts as empty; documents without a language are compared with
    each other.  Every count is made within the document's own row.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    # Each step is a column that the next one uses more than once, so that Spark computes it once.
    steps = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), value.alias("whole"))
    steps = steps.join(common, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    steps = steps.withColumn("text", F.btrim("whole", F.lit(_WHITE)))
    steps = steps.withColumn("words", F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(F.split("text", r"[\x20\x09-\x0D]+")))
    steps = steps.withColumn("lines", F.filter(F.split("whole", "\n"), lambda x: F.btrim(x, F.lit(_WHITE)) != ""))
    steps = steps.withColumn("rest", F.regexp_replace("text", r"[a-z\x20\x09-\x0D]+", ""))
    steps = steps.withColumn("common", F.filter("words", lambda w: F.array_contains("known", w)))
    steps = steps.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    starts = F.sequence(F.lit(0), F.size("hashes") - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))
    steps = steps.withColumn("windows", F.when(F.size("hashes") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")))
    # Only texts with fewer different windows than windows repeat one; sorting brings equal ones together.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    steps = steps.withColumn("again", F.when(repeats, F.col("windows")).otherwise(F.array().cast("array<bigint>")))
    steps = steps.withColumn("placed", F.array_sort(F.transform("again", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    beside = F.zip_with("placed", _rest("placed"), lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
    steps = steps.withColumn("starts", F.array_sort(F.array_distinct(F.flatten(F.array_compact(beside)))))
    covered = F.zip_with("starts", _rest("starts"), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return steps.select(
        "doc_id", "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count("rest", r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda s, x: s + x).cast("long").alias("n_repeat_words"),
        *[_count("rest", kind).alias(f"n_{name}") for name, kind in CHARACTER_KINDS.items()],
        F.transform("known", lambda k: F.size("common") - F.size(F.array_remove("common", k))).alias("n_common"))


def _count(text: str, pattern: str) -> Column:
    """How many characters of ``text`` match the pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))


def _rest(values: str) -> Column:
    """The array without its first entry."""
    return F.slice(values, F.lit(2), F.size(values))


def _distance(own: list[Column], reference: list[Column]) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms that each sum to 1."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    total = reduce(lambda a, b: a + b, [part(p, q) + part(q, p) for p, q in zip(own, reference)])
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def judge(docs: DataFrame, most_strange: float = 0.165, most_unlike: float = 0.225, least_chars: int = 250, least_words: int = 100,
          least_documents: int = 20) -> DataFrame:
    """The counts of ``measure`` with ``base_failed`` and the verdict ``kept``.

    A document is dropped if it fails the base rules (under 10 words, or more
    than a fifth of them in repeated 5-word windows), if its kinds of characters
    lie further than ``most_strange`` from its language's, or its common words
    further than ``most_unlike``.  Shares vary much in short texts, so the two
    comparisons need ``least_chars`` characters and ``least_words`` words, and a
    language with ``least_documents`` documents to compare with.
    """
    spark = docs.sparkSession
    # Stored, the small tables of languages have a known size, by which Spark chooses how to join them.
    counts = stored(spark, measure(docs, stored(spark, common_words(docs), "common-words")), "document-counts")
    kinds = [f"n_{k}" for k in CHARACTER_KINDS]
    length = F.greatest(F.col("word_chars"), F.lit(1))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    shares = counts.withColumn("base_failed", failed)
    for name in kinds:
        shares = shares.withColumn(f"share_{name}", F.col(name) / length)
    words = [f"word_{i}" for i in range(COMMON_WORDS)]
    for i, name in enumerate(words):
        shares = shares.withColumn(name, F.coalesce(F.get("n_common", F.lit(i)), F.lit(0)) / F.greatest("n_words", F.lit(1)))
    parts = [*[f"share_{k}" for k in kinds], *words]
    typical = [((F.avg(p) + F.percentile_approx(p, 0.5, 1000)) / 2).alias(f"of_{p}") for p in parts]
    long_enough = ~F.col("base_failed") & (F.col("word_chars") >= least_chars)
    references = shares.where(long_enough).groupBy(F.col("lang").alias("of_lang")).agg(F.count("*").alias("of_documents"), *typical)
    joined = shares.join(stored(spark, references, "language-references"), F.col("lang").eqNullSafe(F.col("of_lang")), "left")

    def histogram(names: list[str]) -> list[Column]:
        found = [F.col(n) for n in names]
        return [*found, F.greatest(1 - reduce(lambda a, b: a + b, found), F.lit(0.0))]

    strange = _distance(histogram([f"share_{k}" for k in kinds]), histogram([f"of_share_{k}" for k in kinds]))
    unlike = _distance(histogram(words), histogram([f"of_{w}" for w in words]))
    known = F.col("of_documents") >= least_documents
    measured = joined.withColumn("character_distance", F.when(known & (F.col("word_chars") >= least_chars), strange))
    measured = measured.withColumn("word_distance", F.when(known & F.col("n_common").isNotNull() & (F.col("n_words") >= least_words), unlike))
    good = (F.coalesce("character_distance", F.lit(0.0)) <= most_strange) & (F.coalesce("word_distance", F.lit(0.0)) <= most_unlike)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                           (~F.col("base_failed") & good).alias("kept"), "character_distance", "word_distance")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is worth keeping."""
    return judge(read_table(spark, tables_dir, "documents"))
