"""Documents that hold benchmark questions, re-parameterised ones included.

Numbers, names and units become typed placeholders, and windows of the resulting
templates are joined by hash. For each document and question that share enough
windows, the values behind the placeholders are compared at each place where the
question may stand: a copy with other numbers or names replaces each value by one value
throughout. Exact copies are found by their words, in any letter case. Only DataFrame
operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
#: The share of a question's windows that a document must hold.
COVERAGE = 0.8
#: The share of placeholder values that must map to a single value.
CONSISTENCY = 0.8
#: Questions' windows are broadcast up to this many rows (24 bytes each).
BROADCAST_WINDOWS = 1_000_000

#: A word is a run of letters, marks and digits, with points and commas inside numbers.
WORD = r"[0-9]+(?:[.,][0-9]+)*|[\p{L}\p{M}]+"
#: Units of measure and money that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz ml l s min h ms hz kb mb gb w kw v a "
    "percent dollars euros cents metres meters miles hours minutes seconds days weeks years"
).split()


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def template(text: Column) -> Column:
    """The words of a text with placeholders: ``0`` for numbers, ``1`` for names
    (capitalised words), ``2`` for units after a number; other words in lower case."""
    numbers = F.regexp_replace(F.coalesce(text, F.lit("")), r"[0-9]+(?:[.,][0-9]+)*", " 0 ")
    bare = F.concat(F.lit(" "), F.regexp_replace(numbers, r"[^\p{L}\p{M}0-9 ]+", " "))
    names = F.regexp_replace(bare, r" \p{Lu}[\p{Ll}\p{M}]++(?= |$)", " 1")
    units = F.regexp_replace(F.lower(names), rf" 0 +(?:{'|'.join(UNITS)})(?= |$)", " 0 2")
    return F.array_remove(F.split(units, " "), "")


def _windows(texts: DataFrame, *keys: str, telling: bool = True) -> DataFrame:
    """One row per window of a text's template: its place (from 1) and hash.

    With ``telling``, windows with fewer than two words that aren't placeholders are
    left out, as they say too little.
    """

    def hashes(words: Column) -> Column:
        def held(place: Column) -> list[Column]:
            return [F.get(words, place + i) for i in range(-1, WINDOW - 1)]

        places = F.sequence(F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(1)))
        if telling:
            places = F.filter(
                places,
                lambda i: F.size(F.filter(F.array(*held(i)), lambda w: ~w.isin("0", "1", "2"))) >= 2,
            )
        return F.transform(
            places, lambda i: F.struct(i.alias("place"), F.xxhash64(*held(i)).alias("window"))
        )

    # the words are bound by a lambda first, so that they aren't made anew for each place
    bound = F.transform(F.array(template(F.col("text"))), hashes)
    return texts.select(*keys, F.inline(F.element_at(bound, 1)))


def contaminated_documents(
    docs: DataFrame,
    questions: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row for each document and benchmark question that it holds.

    Returns ``doc_id``, ``text_hash`` (tells apart documents with one id), ``item_id``,
    ``coverage`` (share of the question's windows found), ``values`` (distinct
    placeholder values of the question), ``consistency`` (their share that maps to a
    single value) and ``reparameterised`` (whether a value differs). If the document holds
    the question more than once, they describe the place that agrees best.

    Questions with equal texts count as one, under their smallest id. Null and empty
    texts, on either side, match nothing. Exact copies are found in any letter case; a
    question of one or two words only as a whole document, as it occurs by chance.
    Questions without a window that has two words besides placeholders are found only as
    exact copies. Repeated documents give one row.
    """
    items = (
        questions.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
        .where("text is not null")
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("text"))
    )
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash")
    ).where("text is not null")

    asked = _windows(items, "item").withColumnRenamed("place", "item_place")
    totals = asked.groupBy("item").agg(F.count("*").alias("windows"))
    broadcast = asked.count() <= BROADCAST_WINDOWS
    # other windows match nothing, but some are too frequent to be shuffled
    windows = _windows(texts, "doc_id", "text_hash", telling=not broadcast)
    shared = (
        windows.join(F.broadcast(asked) if broadcast else asked, "window")
        .groupBy("doc_id", "text_hash", "item")
        .agg(
            F.count_distinct("item_place").alias("found"),
            F.collect_set(F.struct("item_place", "place")).alias("matches"),
        )
        .join(totals, "item")
        .withColumn("coverage", F.col("found") / F.col("windows"))
        .where(F.col("coverage") >= COVERAGE)
        .drop("found", "coverage")
    )

    both = (
        shared.join(
            texts.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "text"),
            F.expr("doc_id <=> id and text_hash = hash"),
        )
        .withColumn("doc_words", words_of(F.col("text")))
        .drop("text", "id", "hash")
        .join(items, "item")
        .withColumn("item_words", words_of(F.col("text")))
        .withColumn("item_template", template(F.col("text")))
    )
    # the words are bound to w first, so that they aren't extracted anew for each place
    held = F.expr(
        f"""transform(array(struct(doc_words, item_words, item_template)), w ->
        transform(matches, m -> struct(m.item_place, m.place - m.item_place as shift,
        filter(transform(sequence(0, {WINDOW - 1}),
        o -> struct(get(w.item_template, m.item_place + o - 1) as kind,
                    get(w.item_words, m.item_place + o - 1) as asked,
                    get(w.doc_words, m.place + o - 1) as held)), p -> p.kind in ('0', '1', '2')) as pairs)))[0]"""
    )
    # The question may stand in a document more than once, with other values each time.
    # Matches are judged by exact shift, in two overlapping series of stretches as long as
    # the question (for copies with words more or less) and all together.
    stretches = F.expr(
        """array(struct(0 as kind, shift as number),
        struct(1 as kind, cast(floor(shift / length) as int) as number),
        struct(2 as kind, cast(floor((shift + length / 2) / length) as int) as number),
        struct(3 as kind, 0 as number))"""
    )
    keys = ["doc_id", "text_hash", "item_id"]
    judged = (
        both.select(*keys, "windows", F.size("item_template").alias("length"), F.inline(held))
        .withColumn("stretch", F.explode(stretches))
        .groupBy(*keys, "windows", "stretch")
        .agg(
            F.count_distinct("item_place").alias("found"),
            F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
        )
    )
    values = F.size(F.array_distinct(F.col("pairs.asked")))
    passed = judged.select(
        *keys,
        (F.col("found") / F.col("windows")).alias("coverage"),
        F.when(values == 0, 1.0).otherwise(values / F.size("pairs")).alias("consistency"),
        (~F.exists("pairs", lambda p: p.asked != p.held)).alias("exact"),
        values.alias("values"),
    ).where((F.col("coverage") >= COVERAGE) & (F.col("consistency") >= CONSISTENCY))
    best = passed.groupBy(*keys).agg(
        F.max(F.struct("coverage", "consistency", "exact", "values")).alias("best")
    )
    leaks = best.select(
        *keys, "best.coverage", "best.values", "best.consistency", (~F.col("best.exact")).alias("reparameterised")
    )
    # capital letters decide what counts as a name, so copies in other letters have other
    # templates: exact copies are also searched by their words alone
    copies = _exact_copies(texts, items.where(F.size(words_of(F.col("text"))) > 0), broadcast)
    found = F.struct(~F.col("reparameterised"), "coverage", "values", "consistency", "reparameterised")
    return (
        leaks.union(copies)
        .groupBy(*keys)
        .agg(F.max(found).alias("found"))
        .select(*keys, "found.coverage", "found.values", "found.consistency", "found.reparameterised")
    )


def _exact_copies(texts: DataFrame, items: DataFrame, broadcast: bool) -> DataFrame:
    """Documents that hold all words of a question in order, in any case, in the columns
    of :func:`contaminated_documents`. Questions of one or two words must be the whole
    document, as they occur by chance."""
    lengths = items.select(F.size(words_of(F.lower("text"))).alias("n")).distinct().collect()
    widths = sorted({min(r.n, WINDOW) for r in lengths}) or [WINDOW]

    def windows(words: Column) -> Column:
        """Places (from 1) and hashes of all runs of as many words as a width."""

        def of_width(width: int) -> Column:
            places = F.sequence(F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1)))
            runs = F.transform(
                places,
                lambda i: F.struct(
                    i.alias("place"),
                    F.lit(width).alias("width"),
                    F.xxhash64(*[F.get(words, i + k) for k in range(-1, width - 1)]).alias("window"),
                    F.size(words).alias("length"),
                ),
            )
            return F.when(F.size(words) >= width, runs).otherwise(F.slice(runs, 1, 0))

        return F.concat(*map(of_width, widths))

    def listed(rows: DataFrame, *keys: str) -> DataFrame:
        # the words are bound by a lambda first, so that they aren't made anew for each place
        bound = F.transform(F.array(words_of(F.lower("text"))), windows)
        return rows.select(*keys, F.inline(F.element_at(bound, 1)))

    wanted = (
        listed(items, "item", "item_id")
        .where(F.col("width") == F.least("length", F.lit(WINDOW)))
        .withColumnRenamed("place", "item_place")
    )
    held = listed(texts, "doc_id", "text_hash").withColumnRenamed("length", "doc_length")
    kinds = F.arrays_zip(template(F.col("text")).alias("kind"), words_of(F.col("text")).alias("word"))
    values = items.select(
        "item",
        F.size(
            F.array_distinct(F.transform(F.filter(kinds, lambda k: k.kind.isin("0", "1", "2")), lambda k: k.word))
        ).alias("values"),
    )
    return (
        held.join(F.broadcast(wanted) if broadcast else wanted, ["width", "window"])
        .where("length > 2 or doc_length = length")
        .withColumn("shift", F.col("place") - F.col("item_place"))
        .groupBy("doc_id", "text_hash", "item", "item_id", "length", "width", "shift")
        .agg(F.count_distinct("item_place").alias("found"))
        .where("found = length - width + 1")
        .select("doc_id", "text_hash", "item", "item_id")
        .distinct()
        .join(values, "item")
        .select(
            "doc_id", "text_hash", "item_id", F.lit(1.0).alias("coverage"), "values",
            F.lit(1.0).alias("consistency"), F.lit(False).alias("reparameterised"),
        )
    )
