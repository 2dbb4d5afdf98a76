"""Queries that run each operator with production parameters on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``conversations`` (conv_id, turn, role, text). The classifier queries hold out one fold of the ids
and flag those rows, so accuracy can be computed from the result.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tickerloom.llm.chat import rotate_perspectives
from tickerloom.llm.collocations import mine_collocations
from tickerloom.llm.decontamination import find_leaks
from tickerloom.llm.jaccard import similar_groups
from tickerloom.llm.language import fit_language_profiles
from tickerloom.llm.near_duplicates import find_near_duplicate_groups
from tickerloom.llm.packing import pack_documents
from tickerloom.llm.passages import find_repeated_passages
from tickerloom.llm.pii import BASE_KINDS, learn_detector
from tickerloom.llm.quality_classifier import learn_quality_classifier
from tickerloom.llm.quality_rules import learn_quality_rules
from tickerloom.llm.spelling import find_spelling_variants
from tickerloom.llm.toxicity import learn_toxicity

TOKENIZER_NAME = "word_bpe_49k.json"

# Reference implementation of ``benchmark_leaks`` in plain DuckDB SQL. The tests compare the two results.
BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(regexp_replace(
        replace(lower(text), 'ß', 'ss'),
        '[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]', ' \0 ', 'g'
    ), '[\pL\pM\pN]+') AS words
    FROM texts
), shingled AS (
    SELECT doc_id, item_id,
        list_distinct([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS shingles
    FROM worded
    JOIN (SELECT DISTINCT least(len(words), 5) AS n FROM worded WHERE item_id IS NOT NULL AND len(words) > 0)
        ON item_id IS NULL OR n = least(len(words), 5)
), shingles AS (
    SELECT doc_id, item_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
)
SELECT doc.doc_id, item.item_id, count(*) AS shared_shingles, item.size AS item_shingles,
    count(*) / item.size AS containment
FROM shingles AS doc JOIN shingles AS item USING (shingle)
WHERE doc.doc_id IS NOT NULL AND item.item_id IS NOT NULL
GROUP BY doc.doc_id, item.item_id, item.size
HAVING containment >= 0.8
"""

# Reference implementation of ``jaccard_groups``.
JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS last FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(last - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

# Reference implementation of ``phrase_collocations``.
PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces)
    )
    GROUP BY ALL
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 30
), insides AS (
    SELECT lang, a, len(words) AS size, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS inside
    FROM candidates
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates AS own
    ANTI JOIN insides ON insides.lang = own.lang AND inside = words AND size > len(words)
        AND 100 * insides.a >= 80 * own.a
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
        (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the packing tokenizer's path in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII count per base kind, a digest of the base spans, and all spans as kind:start:end."""
    documents = read_table(spark, folder, "documents")
    detections = documents.select(
        "doc_id", learn_detector(documents).spans("text").alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with profiles trained on three quarters of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    profiles = fit_language_profiles(documents.filter(~held_out))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), profiles.identify("text").alias("guess")
    )
    return predictions.select(
        "doc_id", "held_out", col("guess.language").alias("lang_pred"), "guess.score"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the boosted trees."""
    documents = read_table(spark, folder, "documents")
    rules = learn_quality_rules(documents, read_table(spark, folder, "labels"))
    return documents.select("doc_id", rules.judge("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(tokenizer_dir)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four fifths of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = learn_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _predict_held_out(documents, held_out, model.score("text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a calibrated classifier trained on two thirds of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    classifier = learn_quality_classifier(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _predict_held_out(documents, held_out, classifier.score("text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of 50 or more words that nearly duplicate part of an earlier document, along with their source."""
    return find_repeated_passages(read_table(spark, folder, "documents"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant, and its loss spans."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's three-word shingle count and the smallest id in its connected component.

    Two documents are connected if their Jaccard similarity is at least 90%.
    """
    return similar_groups(
        read_table(spark, folder, "documents"), shingle_words=3, percent=90
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words per language, ranked by cohesion."""
    return mine_collocations(read_table(spark, folder, "documents"))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each corpus word with its more frequent spelling at edit distance 1 and the root of its variant group."""
    return find_spelling_variants(read_table(spark, folder, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _predict_held_out(
    documents: DataFrame, held_out: Column, score: Column
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
