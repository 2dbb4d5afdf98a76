"""Collocation mining: find the phrases in each language whose parts rarely occur independently."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from tickerloom.llm.hot_keys import salted_join
from tickerloom.llm.stripes import explode_extensions, compute_frequent_stripes
from tickerloom.runtime import materialize

UNKNOWN_LANGUAGE = "und"
# Dice coefficient, scaled by 1,000,000.
_SCORE_SQL = "CAST(a AS decimal(20, 0)) * 2000000 DIV (CAST(l AS decimal(20, 0)) + r)"
# Number of salt buckets per language in the first stage of top-k selection.
_NUM_SALT_BUCKETS = 1024


def mine_collocations(
    documents: DataFrame,
    longest: int = 4,
    min_count: int = 30,
    subsumed_percent: int = 80,
    top: int = 2000,
    language_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``top`` collocations per language as ``lang, rank, phrase, a, l, r, n, score``.

    Texts are split into segments on punctuation and line breaks, then into words on spaces and tabs. ASCII letters are
    lowercased. A candidate is an n-gram of 2 to ``longest`` words whose frequency ``a``, including overlapping
    occurrences, is at least ``min_count``. Its ``score`` is the minimum Dice coefficient over all split points, taking
    the first on ties; ``l`` and ``r`` are the frequencies of the left and right parts at that split. A candidate is
    dropped if a longer candidate containing it has at least ``subsumed_percent`` percent of its frequency. ``n`` is the
    language's total word count. Score ties are broken by descending frequency, then by phrase in byte order.

    A null language becomes ``und``. Null and empty texts are ignored, long texts are not truncated, and rows are not
    deduplicated. Empty input produces no rows. Other columns are ignored, regardless of name.
    """
    if longest < 2 or min_count < 1:
        raise ValueError("a collocation has at least two words and one occurrence")
    language = coalesce(col(language_column).cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = documents.select(
        language.alias("lang"), col(text_column).cast("string").alias("text")
    )
    stripes = compute_frequent_stripes(texts, longest, min_count)
    prefixes = stripes.groupBy("lang", col("prefix").alias("phrase"))
    prefixes = materialize(
        prefixes.agg(F.sum("total").alias("total"), F.max("most").alias("most")),
        "prefix-totals",
    )

    candidates = explode_extensions(stripes.filter("prefix <> ''")).withColumnRenamed(
        "count", "a"
    )
    unsubsumed = materialize(
        _drop_subsumed(candidates, prefixes, subsumed_percent), "free-phrases"
    )
    word_counts = prefixes.filter("phrase = ''").selectExpr("lang", "total AS n")
    top_phrases = _top_k_per_language(
        _score_at_weakest_split(unsubsumed, prefixes), top
    ).join(word_counts, "lang")
    return top_phrases.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _drop_subsumed(
    candidates: DataFrame, prefixes: DataFrame, threshold_percent: int
) -> DataFrame:
    """Drop candidates contained in a longer candidate with at least ``threshold_percent`` percent of their frequency.

    Checking one-word extensions on either side is enough, since extending a phrase never increases its frequency.
    """
    without_first_word = expr("substring(phrase, instr(phrase, ' ') + 1) AS phrase")
    left_extensions = candidates.groupBy("lang", without_first_word).agg(
        F.max("a").alias("most_before")
    )
    return (
        candidates.join(prefixes.filter("most > 0"), ["lang", "phrase"], "left")
        .join(left_extensions, ["lang", "phrase"], "left")
        .withColumn("longer", greatest("most", "most_before").cast("decimal(20, 0)"))
        .filter(
            f"longer IS NULL OR longer * 100 < CAST(a AS decimal(20, 0)) * {threshold_percent}"
        )
        .select("lang", "phrase", "a")
    )


def _score_at_weakest_split(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Score each candidate by its minimum Dice coefficient over all split points.

    Each side of a split is itself a frequent prefix, so its frequency is its stripe total.
    """
    subphrases = (
        candidates.withColumn("words", size(split("phrase", " ")))
        .withColumn("cut", explode(sequence(lit(1), col("words") - 1)))
        .withColumn("taken", explode(array("cut", col("cut") - col("words"))))
        .withColumn("part", expr("substring_index(phrase, ' ', taken)"))
    )
    totals = prefixes.selectExpr("lang", "phrase AS part", "total")
    return (
        salted_join(subphrases, totals, ["lang", "part"], spread_by=["phrase"])
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(
            expr("max(total) FILTER (WHERE taken > 0) AS l"),
            expr("max(total) FILTER (WHERE taken < 0) AS r"),
        )
        .groupBy("lang", "phrase", "a")
        .agg(
            F.min(struct(expr(_SCORE_SQL).alias("score"), "cut", "l", "r")).alias(
                "weakest"
            )
        )
        .select("lang", "phrase", "a", "weakest.*")
    )


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    def top_k(df: DataFrame, *partition_keys: str) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= top
        )

    return top_k(
        top_k(
            scored.withColumn("heat", pmod(xxhash64("phrase"), lit(_NUM_SALT_BUCKETS))),
            "lang",
            "heat",
        ),
        "lang",
    )
