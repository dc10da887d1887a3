"""Quality rules: fixed counts, and how far a text's make-up is from its language's.

A text is measured by two histograms: its characters by class and its use of
the language's most common words. The Jensen-Shannon distance (0 to 1) to the
same histograms over all distinct texts of that language tells tables, symbol soup,
stuttering and shouting from prose. Both need enough words to mean anything,
so shorter texts are judged by the fixed rules alone.

Everything is built-in SQL functions on arrays of words, so a document is never
taken apart into rows to be measured. Copies are found by hashes, so just texts
that may have some are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"

#: Fixed rules: the fewest words, and the largest share (%) of words in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50

#: Words in a language's histogram, and the fewest words of a text that each distance needs.
COMMON_WORDS, LEAST_FOR_CHARACTERS, LEAST_FOR_WORDS = 20, 50, 100

#: The largest distances of a text that is kept.
CHARACTER_DISTANCE, WORD_DISTANCE = 0.3, 0.7

#: Words up to which a place fits the low bits of a hash.
_PLACES = 1 << 20


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def _size(values: Column) -> Column:
    return F.size(values).cast("long")


def _character_classes(text: str, word_chars: str) -> Column:
    """Counts of capitals, digits, symbols, punctuation, white space, and all else (mostly small letters)."""
    rare = [F.regexp_count(text, F.lit(p)).cast("double") for p in (r"\p{Lu}", r"\p{Nd}", r"[#*$%&|<>]", r"[.,;:!?'\"()-]")]
    return F.array(*rare, (F.length(text) - F.col(word_chars)).cast("double"), F.col(word_chars) - sum(rare[1:], rare[0]))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, to base 2, of two histograms of counts: 1 if just ``p`` is empty, 0 without ``q``."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    share = lambda a: F.transform(a, lambda x: x / total(a))
    both = F.zip_with(share(p), share(q), lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.when(F.coalesce(total(q), F.lit(0.0)) <= 0, 0.0).when(total(p) <= 0, 1.0).otherwise(
        F.sqrt(F.greatest(total(both) / 2, F.lit(0.0))))


def _with_counts(rows: DataFrame) -> DataFrame:
    """Adds the fixed rules' counts to rows with ``_text`` and ``_words``."""
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    near = lambda a, i: F.get(a, i)
    shingle = lambda i: F.xxhash64(near(F.col("_words"), i), near(F.col("_words"), i + 1), near(F.col("_words"), i + 2))
    # Hashes that carry their place in the low bits sort as plain numbers. Few places have a neighbour
    # with the same high bits, and just those are compared by the whole hash.
    places = F.transform("_words", lambda w, i: shingle(i).bitwiseAND(F.lit(-_PLACES)).bitwiseOR(F.pmod(i, F.lit(_PLACES)).cast("long")))
    high = lambda x: x.bitwiseAND(F.lit(-_PLACES))
    alike = lambda x, other: F.coalesce(high(x) == high(other), F.lit(False))
    before = lambda column, i: near(F.col(column), F.greatest(i - 1, F.lit(0)))
    close = F.filter("_coarse", lambda x, i: alike(x, near(F.col("_coarse"), i + 1)) | ((i > 0) & alike(x, before("_coarse", i))))
    all_places = F.sequence(F.lit(0), F.greatest(F.size("_words") - 3, F.lit(0)))
    open_ = F.when(F.size("_words") < _PLACES, F.transform(close, lambda x: x.bitwiseAND(F.lit(_PLACES - 1)).cast("int"))).otherwise(all_places)
    same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
    repeated = F.filter("_sorted", lambda x, i: same(x, near(F.col("_sorted"), i + 1)) | ((i > 0) & same(x, before("_sorted", i))))
    covered = F.aggregate(
        F.transform("_places", lambda p, i: F.least(F.lit(3), F.coalesce(near(F.col("_places"), i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda s, x: s + x)
    return (
        rows.withColumn("_word_chars", F.length(F.regexp_replace("_text", SPACES, "")).cast("long"))
        .withColumn("_lines", lines)
        .withColumn("_n_dup_lines", _size(F.col("_lines")) - _size(F.array_distinct("_lines"))).drop("_lines")
        .withColumn("_coarse", F.sort_array(F.slice(places, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))))
        .withColumn("_open", open_).drop("_coarse")
        .withColumn("_sorted", F.sort_array(F.transform("_open", lambda i: F.struct(shingle(i).alias("h"), i.alias("i"))))).drop("_open")
        .withColumn("_places", F.sort_array(F.transform(repeated, lambda x: x["i"]))).drop("_sorted")
        .withColumn("_n_repeat_words", covered).drop("_places")
        .withColumn("_classes", _character_classes("_text", "_word_chars"))
    )


def _distinct(texts: DataFrame) -> DataFrame:
    """``texts`` (lang, _text) without repeated rows; only those that may have a copy are shuffled.

    Hashes that several rows have are marked in at most 2^18 words of 64 bits, small enough for every task.
    """
    texts = texts.withColumn("_hash", F.xxhash64("lang", "_text"))
    texts = texts.select("lang", "_text", "_hash", F.shiftrightunsigned("_hash", 46).alias("_place"))
    bit = F.expr("shiftleft(1L, cast(_hash & 63 as int))")
    copied = texts.groupBy("_hash", "_place").count().filter("count > 1").groupBy("_place").agg(F.bit_or(bit).alias("_marks"))
    marked = texts.join(F.broadcast(copied), "_place", "left").select(
        "lang", "_text", F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False)).alias("_copied"))
    return marked.filter(~F.col("_copied")).union(marked.filter("_copied").distinct()).select("lang", "_text")


def language_references(docs: DataFrame) -> DataFrame:
    """Per language: its character histogram and its most common words with their counts, over all distinct texts.

    A text counts once however many copies it has, so copies of an odd text don't make it the norm.
    """
    docs = _distinct(docs.select("lang", F.coalesce("text", F.lit("")).alias("_text")))
    characters = (
        docs.withColumn("_word_chars", F.length(F.regexp_replace("_text", SPACES, "")))
        .withColumn("c", _character_classes("_text", "_word_chars"))
        .groupBy("lang").agg(F.array(*[F.sum(F.col("c")[i]) for i in range(6)]).alias("_lang_classes"))
    )
    counts = docs.select("lang", F.explode(_words(F.col("_text"))).alias("word")).groupBy("lang", "word").count()
    first = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    common = (
        counts.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= COMMON_WORDS)
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("n", "word", "count"))).alias("_common"))
    )
    return characters.join(common, characters["lang"].eqNullSafe(common["lang"]), "left").select(
        characters["lang"].alias("_lang"), "_lang_classes", F.col("_common.word").alias("_common"),
        F.transform("_common.count", lambda n: n.cast("double")).alias("_lang_words"))


def judge(docs: DataFrame) -> DataFrame:
    """Measures every row of ``docs`` (text, lang, any others) and says whether to keep it.

    Returns ``row``, the input row as a struct, with n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, character_distance,
    word_distance, base_failed and kept. A null text has no words and fails;
    rows without a language are compared among themselves.
    """
    references = language_references(docs)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("_text"), F.col("lang").alias("_own"))
    rows = _with_counts(rows.withColumn("_words", _words(F.col("_text"))))
    # A row of under 2 KB per language: small enough for every task, however many texts there are.
    rows = rows.join(F.broadcast(references), F.col("_own").eqNullSafe(F.col("_lang")), "left")
    known = F.filter("_words", lambda w: F.array_contains("_common", w))
    # Naming _known twice keeps it a column of its own, which is worked out once and not for every common word.
    used = F.transform("_common", lambda c: F.when(F.size("_known") == 0, 0.0).otherwise(_size(F.filter("_known", lambda w: w == c)).cast("double")))
    words = _size(F.col("_words"))
    rows = rows.withColumn("_known", known).withColumn("_used", used).select(
        "row", words.alias("n_words"), F.col("_word_chars").alias("word_chars"), F.col("_classes")[2].cast("long").alias("n_symbols"),
        F.col("_n_dup_lines").alias("n_dup_lines"), F.col("_n_repeat_words").alias("n_repeat_words"),
        _distance(F.col("_classes"), F.col("_lang_classes")).alias("character_distance"),
        _distance(F.col("_used"), F.col("_lang_words")).alias("word_distance"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    fits = ((F.col("n_words") < LEAST_FOR_CHARACTERS) | (F.col("character_distance") <= CHARACTER_DISTANCE)) & (
        (F.col("n_words") < LEAST_FOR_WORDS) | (F.col("word_distance") <= WORD_DISTANCE))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & fits)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, unchanged."""
    # A filter on a generated column stays above the measures; else each is worked out again within it.
    return judge(docs).select("row", F.explode(F.array("kept")).alias("_kept")).filter("_kept").select("row.*")
