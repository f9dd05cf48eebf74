"""Find and remove personal data, and the words that would still reveal it.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  A word
that hardly occurs without one of these values beside it identifies the same
person or machine, so the corpus is searched for such words: how much a word
tells about a value is measured by their co-occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.llm.shared import ascii_lower, broadcast_up_to, table
from closingbell.sinks.staging import stage

# Possessive quantifiers, and a start only at the end of the last match or
# where a run begins, keep the search linear on long runs of one kind.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WORD = r"\p{L}++"
NEARBY = 40  # code points before and after a value that count as beside it
LEAST_CONTEXTS = 3  # different surroundings in which a word must stand beside a value
GENERALISE, REMOVE = 0.8, 0.95  # share of a value's information that a word gives away
BROADCAST_WORDS = 1_000_000
CHUNK = 1000  # code points per part of a text that is cut up to find places in it quickly


def _whole_words(part: Column, length: Column, cut_at: str) -> Column:
    """Drop the word that was cut when ``part`` was taken from a text of ``length`` code points."""
    return F.when(length > NEARBY, F.regexp_replace(part, rf"^{WORD}" if cut_at == "^" else rf"{WORD}$", "")).otherwise(part)


def locate(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Matches of ``patterns`` in ``texts`` (``doc_id, text``), leftmost and without overlap per kind.

    Returns ``doc_id, kind, start, end`` in code points (end exclusive), the
    ``value`` and up to ``NEARBY`` code points on both sides of it.
    """
    text = F.col("text")
    kinds = F.array(*[
        F.when(text.rlike(p), F.struct(F.lit(k).alias("kind"), F.split(text, p, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias("values")))
        for k, p in patterns.items()
    ])
    matches = (
        texts.select("doc_id", F.explode(kinds).alias("m")).where("m is not null")
        .select("doc_id", "m.kind", F.posexplode(F.arrays_zip("m.gaps", "m.values", F.slice("m.gaps", 2, F.greatest(F.size("m.gaps") - 1, F.lit(0))).alias("after"))).alias("i", "at"))
        .where("at.values is not null")
        .select(
            "doc_id", "kind", "i", F.col("at.values").alias("value"), F.length("at.gaps").alias("gap"),
            _whole_words(F.right("at.gaps", F.lit(NEARBY)), F.length("at.gaps"), "^").alias("before"),
            _whole_words(F.left("at.after", F.lit(NEARBY)), F.length("at.after"), "$").alias("after"),
        )
    )
    so_far = Window.partitionBy("doc_id", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return matches.select("doc_id", "kind", (end - F.length("value")).alias("start"), end.alias("end"), "value", "before", "after")


def _passes_luhn(digits: Column) -> Column:
    def add(total, i):
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def base_spans(texts: DataFrame) -> DataFrame:
    """Valid addresses and numbers in ``texts``; see :func:`locate` for the columns."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    up_to_255 = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    valid = (
        F.when(F.col("kind") == "ip", F.col("value").rlike(rf"^{up_to_255}(?:\.{up_to_255}){{3}}$"))
        .when(F.col("kind") == "card", F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False))
        .when(F.col("kind") == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )
    return locate(texts, PATTERNS).where(valid)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def revealing_words(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Words that give away a protected value: ``word, disclosure``.

    With probabilities taken over all words of the corpus, a word's disclosure
    is its pointwise mutual information with the value, divided by the value's
    own information.  It is 1 for a word that never occurs without the value.
    A pair counts once per different surroundings, so copies of a document are
    no evidence; pairs seen in fewer than ``LEAST_CONTEXTS`` are left out.
    """
    beside = spans.select("value", F.concat_ws(" ", "before", "after").alias("context")).distinct()
    pairs = (
        beside.select("value", F.explode(F.array_distinct(_words(F.col("context")))).alias("word"))
        .groupBy("value", "word").agg(F.count("*").alias("together")).where(F.col("together") >= LEAST_CONTEXTS)
    )
    pairs = stage(pairs, "beside")
    if pairs.isEmpty():
        return pairs.select("word", F.lit(0.0).alias("disclosure"))
    candidates = stage(pairs.select("word").distinct(), "candidates")
    occurring = stage(
        texts.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n")), "word-counts"
    )
    total = occurring.agg(F.sum("n")).first()[0]
    values = spans.groupBy("value").agg(F.count("*").alias("values"))
    both = spans.select("value", F.explode(F.array_distinct(_words(F.concat_ws(" ", "before", "after")))).alias("word")).groupBy("value", "word").agg(F.count("*").alias("joint"))
    information = -F.log2(F.col("values") / total)
    shared = F.log2(F.least(F.col("joint"), F.col("n")) * F.lit(float(total)) / (F.col("n") * F.col("values")))
    return (
        pairs.join(both, ["value", "word"]).join(values, "value")
        .join(occurring.join(broadcast_up_to(candidates, BROADCAST_WORDS), "word", "left_semi"), "word")
        .groupBy("word").agg(F.max(shared / information).alias("disclosure"))
        .where(F.col("disclosure") >= GENERALISE)
    )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """All spans to protect in ``documents``: ``doc_id, kind, start, end``.

    Kinds are those of ``PATTERNS``, and ``related`` (generalise) and
    ``revealing`` (remove) for words that disclose a protected value found in
    the corpus.  Null texts are empty.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = stage(base_spans(texts), "personal-data")
    words = stage(revealing_words(texts, base), "revealing-words")
    spans = base.select("doc_id", "kind", "start", "end")
    if words.isEmpty():
        return spans
    listed = broadcast_up_to(words, BROADCAST_WORDS)
    affected = texts.select("doc_id", F.explode(_words(F.col("text"))).alias("word")).join(listed, "word", "left_semi").select("doc_id").distinct()
    found = locate(texts.join(affected, "doc_id", "left_semi"), {"word": WORD}).withColumn("word", ascii_lower(F.col("value"))).join(listed, "word")
    kind = F.when(F.col("disclosure") >= REMOVE, "revealing").otherwise("related")
    inside = found.alias("w").join(
        spans.alias("s"), (F.col("w.doc_id") == F.col("s.doc_id")) & (F.col("w.start") < F.col("s.end")) & (F.col("s.start") < F.col("w.end")), "left_anti"
    )
    return spans.union(inside.select("doc_id", kind.alias("kind"), "start", "end"))


def _between(chunks: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to before ``end``, read only from the ``chunks`` that hold it."""
    first, last = F.floor(start / CHUNK).cast("int"), F.floor(end / CHUNK).cast("int")
    part = lambda i, at, length: F.coalesce(F.substring(F.get(chunks, i), at.cast("int"), length.cast("int")), F.lit(""))
    across = F.concat(
        part(first, start % CHUNK + 1, F.lit(CHUNK)),
        F.array_join(F.slice(chunks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
        part(last, F.lit(1), end % CHUNK),
    )
    return F.when(first == last, part(first, start % CHUNK + 1, end - start)).otherwise(across)


def protect(documents: DataFrame) -> DataFrame:
    """Per document its ``spans``, in order of kind and start, and the ``clean_text``.

    Protected values and related words are replaced by their kind in square
    brackets, revealing words are removed.  Overlapping spans are replaced
    once, by the kind that starts first.  Documents without personal data keep
    their text.  Repeated rows of one document get equal results.  The time
    for a text grows with its length, however many spans it holds.
    """
    order = F.array_position(F.array(*[F.lit(k) for k in (*PATTERNS, "related", "revealing")]), F.col("kind"))
    before = Window.partitionBy("doc_id").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    covered = find_personal_data(documents).distinct().withColumn("upto", F.coalesce(F.max("end").over(before), F.lit(0)))
    found = covered.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind"))).alias("spans"),
        # A span that begins inside earlier ones is replaced with them.
        F.sort_array(F.collect_list(F.when(F.col("start") >= F.col("upto"), F.struct("start", "upto", "kind")))).alias("cuts"),
        F.max("end").alias("last"),
    )
    text = F.coalesce("text", F.lit(""))
    chunks = F.when(F.col("last").isNotNull(), F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)))
    label = lambda kind: F.when(kind == "revealing", "").otherwise(F.concat(F.lit("["), kind, F.lit("]")))
    pieces = F.transform("cuts", lambda cut: F.concat(_between(F.col("chunks"), cut["upto"], cut["start"]), label(cut["kind"])))
    cleaned = F.concat(F.array_join(pieces, ""), _between(F.col("chunks"), F.col("last"), F.length(text)))
    return documents.select("doc_id", "text").join(found, "doc_id", "left").withColumn("chunks", chunks).select(
        "doc_id", F.coalesce("spans", F.array().cast("array<struct<order:bigint,start:bigint,end:bigint,kind:string>>")).alias("spans"), F.coalesce(cleaned, text).alias("clean_text")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, and its text without them."""
    found = protect(table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    base = F.filter("spans", lambda s: s["order"] <= len(PATTERNS))
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        "clean_text",
    )
