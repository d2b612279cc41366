"""Text features: n-gram terms, vocabulary with document-frequency bounds, sublinear TF-IDF.

Term counting is an explode followed by keyed aggregates. Documents are
hash-partitioned by their key once, before the explode, so counting terms per
document, the per-document norm and per-document scoring all reuse that one
partitioning instead of shuffling the (much larger) exploded rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions.text import classifier_text, ngrams_of, tokens
from triagekit.operators.common import checked_broadcast, require_rows, text_partitions, with_position


def text_ngrams(df: DataFrame, key: str = "ticket_id") -> DataFrame:
    """``(key, terms)``: unigrams in text order, then bigrams, of the classifier text."""
    return df.select(key, tokens(classifier_text()).alias("_tok")).select(key, ngrams_of("_tok").alias("terms"))


def vocabulary_fit(docs: DataFrame, text_col: str = "text", min_df: int = 2, max_df: float = 0.9) -> DataFrame:
    """``(term, index, df, idf)`` fitted on the documents of ``docs``.

    Keeps terms with ``min_df <= df <= max_df * n``; ``index`` numbers kept terms
    from 0 in code-point order; ``idf = ln((1 + n) / (1 + df)) + 1``.
    """
    n = docs.count()
    toks = docs.select(tokens(F.col(text_col)).alias("_tok"))
    per_doc = toks.select(F.explode(F.array_distinct(ngrams_of("_tok"))).alias("term"))
    dfs = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    upper = F.lit(Decimal(str(max_df))) * F.lit(n)
    kept = dfs.where((F.col("df") >= F.lit(min_df)) & (F.col("df") <= upper))
    kept = kept.withColumn("idf", F.log((F.lit(1.0) + F.lit(n)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))
    vocab = with_position(kept, [F.col("term")], name="index", start=0).withColumn("index", F.col("index").cast("int"))
    return require_rows(vocab.select("term", "index", "df", "idf"),
                        "no term is left after pruning; lower min_df or raise max_df")


def term_counts(docs: DataFrame, key: str, text_col: str | None = None, keep_empty: bool = False,
                clustered: bool = False, carry: list[str] | tuple[str, ...] = (), known: DataFrame | None = None) -> DataFrame:
    """``(key, term, tf, *carry)`` per document and term.

    With ``keep_empty`` a document without terms keeps one row with a null term.
    Documents are hash-partitioned by ``key`` once so every later per-document
    step needs no further shuffle; pass ``clustered=True`` when ``docs`` is the
    output of an aggregate on ``key`` (already partitioned that way).

    ``carry`` names document columns to bring along: each value rides only on
    the document's first term row (null elsewhere), so a long description is
    not repeated per term; take it back with ``max`` per document.

    ``known`` (column ``term``, no term twice, small enough for a broadcast) limits the count to its terms.
    Others are dropped before the sort and the count, which most of the time goes into; only a document's
    first term row stays in any case, with a null term if its term isn't known.
    """
    text = F.col(text_col) if text_col else classifier_text()
    part = docs.select(key, text.alias("_text"), *carry)
    if not clustered:
        # Texts grow many times over as terms. With a fixed number Spark doesn't merge partitions by the size of the texts.
        part = part.repartition(text_partitions(docs), key)
    # Tokenize once per document; the n-grams reuse the projected tokens.
    toks = part.select(key, tokens(F.col("_text")).alias("_tok"), *carry)
    explode = F.posexplode_outer if keep_empty else F.posexplode
    terms = toks.select(key, explode(ngrams_of("_tok")).alias("_pos", "term"), *carry)
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    if known is not None:
        terms = terms.join(F.broadcast(known.select("term", F.lit(True).alias("_known"))), "term", "left").where(first | F.col("_known"))
    term = F.col("term") if known is None else F.when(F.col("_known"), F.col("term")).alias("term")
    terms = terms.select(key, term, *[F.when(first, F.col(c)).alias(c) for c in carry])
    return terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"), *[F.max(c).alias(c) for c in carry])


def unknown_words(docs: DataFrame, vocab: DataFrame, key: str) -> DataFrame:
    """``(key, words, unknown)``: each document's words, repeats included, and those that are no term of ``vocab``.

    Documents without words give no row.
    """
    words = docs.select(key, F.explode(tokens(classifier_text())).alias("term"))
    known = checked_broadcast(vocab.select("term", F.lit(True).alias("_known")))
    return words.join(known, "term", "left").groupBy(key).agg(
        F.count("*").alias("words"), F.count_if(F.col("_known").isNull()).alias("unknown"))


def raw_weight(tf: str = "tf", idf: str = "idf"):
    return (F.lit(1.0) + F.log(F.col(tf))) * F.col(idf)


def _known_weights(docs: DataFrame, vocab: DataFrame, key: str, text_col: str | None) -> DataFrame:
    """``(key, term, <vocab columns>, weight)`` for known terms, normalised per document."""
    tf = term_counts(docs, key, text_col)
    known = tf.join(checked_broadcast(vocab), "term").withColumn("_raw", raw_weight())
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(key)))
    return known.withColumn("weight", F.col("_raw") / norm)


def tfidf_transform(docs: DataFrame, vocab: DataFrame, key: str, text_col: str | None = None) -> DataFrame:
    """``(key, term, weight)`` for known terms: ``(1 + ln tf) * idf``, L2-normalised per document.

    Unknown terms are ignored; a document without known terms gives no row.
    """
    return _known_weights(docs, vocab.select("term", "idf"), key, text_col).select(key, "term", "weight")


def indexed_features(docs: DataFrame, vocab: DataFrame, key: str, text_col: str | None = None) -> DataFrame:
    """``(key, indices, values)``: sorted sparse TF-IDF coordinates per document."""
    coords = _known_weights(docs, vocab.select("term", "idf", "index"), key, text_col)
    grouped = coords.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("index", "weight"))).alias("_c"))
    return grouped.select(
        key,
        F.transform("_c", lambda x: x["index"]).alias("indices"),
        F.transform("_c", lambda x: x["weight"]).alias("values"),
    )
