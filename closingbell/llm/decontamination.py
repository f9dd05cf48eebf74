"""Find benchmark passages in training documents with a positional inverted index.

The index holds a posting (document, position) for every occurrence of a
benchmark term in the corpus.  A passage is looked up from its rarest term:
the postings of that term, shifted by its offset, give the possible starts,
and the postings of the other terms confirm them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.llm.shared import ascii_lower, broadcast_up_to, table
from closingbell.sinks.staging import stage

WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_TERMS = 1_000_000


def words(text):
    """Lower-cased words: runs of digits, a-z and non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(text), WORD_BREAKS), "")


def passages(items: DataFrame, length: int) -> DataFrame:
    """Every run of ``length`` words of each item, as rows of terms.

    An item with fewer words is one passage; one without words has none.
    Returns ``item_id, passage_id, n_terms, offset, term``.
    """
    if not 1 <= length <= 62:
        raise ValueError("a passage has 1 to 62 words")
    runs = (
        items.select("item_id", words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), length).alias("words"))
        .distinct()
        .select("item_id", F.monotonically_increasing_id().alias("passage_id"), "words")
    )
    return runs.select(
        "item_id", "passage_id", F.size("words").alias("n_terms"), F.posexplode("words").alias("offset", "term")
    )


def positional_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of ``terms`` (``term, term_id``) in the whole corpus, staged in the work folder.

    Returns ``doc_id, n_words, position, term_id``.  The first word of every
    document has a row even if it is none of the terms (``term_id`` null), so
    the index also knows the length of each document.
    """
    tokens = documents.select("doc_id", words(F.col("text")).alias("words")).select(
        "doc_id", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("position", "term")
    )
    postings = (
        tokens.join(broadcast_up_to(terms, BROADCAST_TERMS), "term", "left")
        .where("term_id is not null or coalesce(position, 0) = 0")
        .select("doc_id", "n_words", "position", "term_id")
    )
    return stage(postings, "postings")


def find_passages(index: DataFrame, wanted: DataFrame, slack: int = 0) -> DataFrame:
    """Occurrences of passages in the indexed documents.

    ``wanted`` holds ``passage_id, n_terms, offset, term_id``.  With ``slack``
    0 the words must follow each other exactly; otherwise each may stand up to
    ``slack`` words from its place counted from the rarest word (a proximity
    match).  Returns ``doc_id, passage_id, start``, ``start`` being the word
    position where the passage begins (for proximity matches, where it would
    begin in exact order).
    """
    postings = index.where("term_id is not null").select("doc_id", "position", "term_id")
    frequency = postings.groupBy("term_id").agg(F.count("*").alias("n"))
    # A passage with a term that the corpus lacks cannot occur.
    known = (
        wanted.join(frequency, "term_id")
        .groupBy("passage_id", "n_terms")
        .agg(F.sort_array(F.collect_list(F.struct("n", "offset", "term_id"))).alias("terms"))
        .where(F.size("terms") == F.col("n_terms"))
    )
    known = stage(known, "passages")

    def place(term):
        return known.select("passage_id", term["offset"].alias("offset"), term["term_id"].alias("term_id"))

    def meet(starts: DataFrame, terms: DataFrame, postings: DataFrame) -> DataFrame:
        """``starts`` with each of ``terms`` that stands where its passage needs it."""
        due = starts.join(terms, "passage_id").withColumn("position", F.col("start") + F.col("offset"))
        if slack:
            due = due.withColumn("position", F.explode(F.sequence(F.col("position") - slack, F.col("position") + slack)))
        return due.join(postings, ["doc_id", "position", "term_id"])

    rarest = place(F.col("terms")[0])
    starts = postings.join(rarest, "term_id").select("doc_id", "passage_id", (F.col("position") - F.col("offset")).alias("start"))
    # Most starts fail at the next rarest term, whose postings are few; a single term is met again by itself.
    second = place(F.element_at("terms", F.least(F.size("terms"), F.lit(2))))
    listed = postings.join(second.select("term_id").distinct(), "term_id", "left_semi")
    starts = meet(starts, second, listed).select("doc_id", "passage_id", "start").distinct()
    every = known.select("passage_id", "n_terms", F.explode("terms").alias("t")).select("passage_id", "n_terms", "t.offset", "t.term_id")
    return (
        meet(starts, every, postings)
        .groupBy("doc_id", "passage_id", "start", "n_terms")
        .agg(F.bit_or(F.expr("shiftleft(1L, offset)")).alias("seen"))
        .where("seen = shiftleft(1L, n_terms) - 1")
        .select("doc_id", "passage_id", "start")
    )


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """How much of each document is benchmark text.

    A word is hit if it lies in a run of ``length`` words that an item also
    has (or in a whole item of fewer words).  Returns per document ``doc_id,
    n_words, n_hit, n_items, item_ids`` (sorted strings) and ``contaminated``.

    Null or empty texts have no words and are clean; an empty benchmark leaves
    every document clean.  Repeated items count once, items without an id hit
    words but are not listed.  ``doc_id`` names a document: repeated rows of
    one document get repeated, equal results.  Other columns are ignored.
    """
    runs = stage(passages(benchmark, length), "benchmark-terms")
    terms = stage(runs.select("term").distinct().withColumn("term_id", F.monotonically_increasing_id()), "terms")
    wanted = stage(runs.join(terms, "term").select("item_id", "passage_id", "n_terms", "offset", "term_id"), "wanted")
    index = positional_index(documents, terms)
    items = wanted.where("offset = 0").select("item_id", "passage_id", "n_terms")

    found = (
        find_passages(index, wanted)
        .join(items, "passage_id")
        .groupBy("doc_id", "start")
        .agg(F.max("n_terms").alias("length"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )
    earlier = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    hit = (
        found.withColumn("covered", F.coalesce(F.max(end).over(earlier), F.lit(0)))
        .groupBy("doc_id")
        .agg(
            F.sum(F.greatest(end - F.greatest("start", "covered"), F.lit(0))).alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"),
        )
    )
    lengths = index.where("coalesce(position, 0) = 0").select("doc_id", F.col("n_words").cast("long").alias("n_words"))
    return lengths.join(hit, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document, with a digest of the items found in it."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )
