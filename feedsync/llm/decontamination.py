"""Benchmark passages inside training texts, found with a positional inverted index.

Only DataFrame functions are used. The index holds a posting (document,
position and the words around) for every occurrence of the terms that the
benchmark is looked up by: the two rarest of each phrase. Their position lists,
shifted by the terms' places in the phrase, are intersected, and the words
around confirm the whole phrase.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsync.session import cut

# What stands between words: every ASCII character but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Terms are sent to all tasks up to this number, and joined by a shuffle beyond it.
BROADCAST_TERMS = 500_000


def split_words(text: Column) -> Column:
    """Words of a text in order, letters as they are."""
    return F.array_remove(F.split(text, SEPARATORS), "")


def fold_case(text: Column) -> Column:
    """A-Z to a-z, every other character to itself."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_word(word: Column) -> Column:
    """As `fold_case`, by a faster way for words of ASCII characters only."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(fold_case(word))


def phrases(items: DataFrame, length: int = 10, key: str = "item_id", text: str = "text") -> DataFrame:
    """`item` and `phrase` for every run of `length` words of the items, once each.

    An item of fewer words is one phrase; an item without a word has none.
    """
    words = items.select(F.col(key).alias("item"), split_words(fold_case(F.col(text))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))
    return (words.select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.array_join(F.slice("words", F.col("start") + 1, length), " ").alias("phrase")).distinct())


def _sized(terms: DataFrame) -> DataFrame:
    """The terms with a hint to send them to all tasks, if they are few enough."""
    return F.broadcast(terms) if terms.limit(BROADCAST_TERMS + 1).count() <= BROADCAST_TERMS else terms


def _ranked_terms(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """`phrase`, `length` and its terms as `ranked` (uses in the texts, place, term), from the rarest on."""
    terms = cut(wanted.select("phrase", F.posexplode(F.split("phrase", " ")).alias("place", "term")))
    uses = (docs.select(F.explode(split_words(F.col("text"))).alias("word")).select(fold_word(F.col("word")).alias("term"))
            .join(_sized(terms.select("term").distinct()), "term", "left_semi")
            .groupBy("term").agg(F.count("*").alias("uses")))
    return cut(terms.join(uses, "term", "left").groupBy("phrase")
               .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "place", "term"))).alias("ranked"))
               .select("phrase", F.size("ranked").alias("length"), "ranked"))


def build_index(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Postings of the terms: `term`, `key`, `position`, and up to `reach` words on either side in `around`.

    `docs` has the columns key and text, `terms` the column term, with A-Z as a-z.
    """
    tokens = docs.select("key", split_words(F.col("text")).alias("words")).select("key", "words", F.posexplode("words").alias("position", "word"))
    first = F.greatest(F.col("position") - reach, F.lit(0))
    return (tokens.withColumn("term", fold_word(F.col("word"))).join(_sized(terms), "term")
            .select("term", "key", "position", F.slice("words", first + 1, F.col("position") - first + reach + 1).alias("around")))


def find_phrases(docs: DataFrame, wanted: DataFrame, length: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `phrase`, `start` and `length` (in words) of every occurrence of the phrases in whole texts.

    `wanted` has the column phrase, as `phrases` returns it for the same
    `length`. A-Z count as a-z. Texts that are null or have no word hold
    nothing. Equal rows of `docs` give equal rows.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return _intersect(docs, _ranked_terms(docs, wanted.select("phrase").distinct()), length).withColumnRenamed("key", key)


def _intersect(docs: DataFrame, ranked: DataFrame, length: int) -> DataFrame:
    # A phrase with a term that no text has occurs nowhere.
    probes = ranked.where(F.col("ranked")[0]["uses"] > 0).select("phrase", "length", F.slice("ranked", 1, 2).alias("probes"))
    probes = probes.select("phrase", "length", F.size("probes").alias("needed"), F.posexplode("probes").alias("rank", "probe"))
    probes = cut(probes.select("phrase", "length", "needed", "rank", F.col("probe.place").alias("place"), F.col("probe.term").alias("term")))
    index = build_index(docs, probes.select("term").distinct(), length - 1)
    # A list of positions shifted by the term's place is a list of starts; both lists must have a start.
    starts = (index.join(_sized(probes), "term").withColumn("start", F.col("position") - F.col("place"))
              .where("start >= 0")
              .withColumn("begin", F.col("start") - F.greatest(F.col("position") - (length - 1), F.lit(0)))
              .withColumn("found", F.when(F.col("rank") == 0, F.slice("around", F.col("begin") + 1, F.col("length")))))
    both = (starts.groupBy("key", "phrase", "start", "length", "needed")
            .agg(F.countDistinct("rank").alias("lists"), F.max("found").alias("found"))
            .where("lists = needed"))
    return both.where(fold_case(F.array_join("found", " ")) == F.col("phrase")).select("key", "phrase", "start", "length")


def find_near(docs: DataFrame, wanted: DataFrame, reach: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and `item`, once each, where the two rarest terms of a phrase stand at most `reach` words apart, in any order.

    Finds reworded passages that `find_phrases` misses. `wanted` is what
    `phrases` returns. Only terms that some text has are chosen from; a phrase
    with fewer than two of them is near nothing.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return _near(docs, _ranked_terms(docs, wanted.select("phrase").distinct()), wanted, reach).withColumnRenamed("key", key)


def _near(docs: DataFrame, ranked: DataFrame, wanted: DataFrame, reach: int) -> DataFrame:
    used = F.array_distinct(F.transform(F.filter("ranked", lambda term: term["uses"] > 0), lambda term: term["term"]))
    pairs = ranked.select("phrase", used.alias("used")).where(F.size("used") > 1)
    # Phrases that overlap often share their rarest terms.
    pairs = cut(pairs.join(wanted, "phrase").select("item", F.col("used")[0].alias("term"), F.col("used")[1].alias("other")).distinct())
    couples = pairs.select("term", "other").distinct()
    sides = couples.select(F.col("term").alias("word"), "*", F.lit(True).alias("first")).union(
        couples.select(F.col("other").alias("word"), "*", F.lit(False)))
    tokens = docs.select("key", F.posexplode(split_words(F.col("text"))).alias("position", "word")).withColumn("word", fold_word(F.col("word")))
    # Stretches of `reach` words: the first term also counts in those beside its own, so that any two terms
    # within reach meet in one, and no stretch holds more than a few positions however common the terms are.
    stretch = F.expr(f"position div {reach}")
    around = F.when(F.col("first"), F.array(stretch - 1, stretch, stretch + 1)).otherwise(F.array(stretch))
    met = (tokens.join(_sized(sides), "word").withColumn("stretch", F.explode(around)).groupBy("key", "term", "other", "stretch")
           .agg(F.collect_set(F.when(F.col("first"), F.col("position"))).alias("a"), F.collect_set(F.when(~F.col("first"), F.col("position"))).alias("b")))
    near = F.exists("a", lambda a: F.exists("b", lambda b: F.abs(a - b) <= reach))
    return met.where(near).select("key", "term", "other").distinct().join(pairs, ["term", "other"]).select("key", "item").distinct()


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """`key`, `n_words`, `n_hit`, `items` and `n_near` for every row of `docs`.

    `n_hit` counts the words inside any occurrence of a phrase of the items,
    `items` lists the keys of the items whose phrases occur, sorted as text, and
    `n_near` counts the items that `find_near` finds within `length` words.
    Texts that are null or have no word have no hits, as have all texts if
    there are no items. Rows that share a key share their hits; a row with a
    null key has none. Other columns of both tables are ignored.
    """
    wanted = cut(phrases(items, length, item_key, item_text))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null")
    ranked = _ranked_terms(texts, wanted.select("phrase").distinct())
    found = cut(_intersect(texts, ranked, length).withColumnRenamed("key", key))
    near = _near(texts, ranked, wanted, length).groupBy("key").agg(F.count("*").alias("n_near")).withColumnRenamed("key", key)
    covered = (found.select(key, F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("position"))
               .distinct().groupBy(key).agg(F.count("*").alias("n_hit")))
    matched = (found.select(key, "phrase").distinct().join(wanted, "phrase")
               .groupBy(key).agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items")))
    return (docs.select(key, F.coalesce(F.size(split_words(F.col(text))), F.lit(0)).cast("long").alias("n_words"))
            .withColumn("n_words", F.greatest("n_words", F.lit(0)))
            .join(covered.join(matched, key), key, "left").join(near, key, "left")
            .select(key, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("n_near", F.lit(0)).alias("n_near")))
