"""Mix sources to target weights with an even, low-discrepancy schedule.

The mix is a row of slots for equal blocks of words. Each slot's golden-ratio
point falls on one source along their cumulative targets, so any stretch of slots
is close to the targets. A source's n-th slot takes the n-th block of its shuffled
documents, which start over after the last. What the slots leave of a target, at
most a few blocks, is settled at the end to the word, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downfield.llm.components import numbered, stored
from downfield.llm.texts import WORD_PATTERN

# Golden-ratio points as whole numbers: multiples of STEP modulo POINTS.
POINTS = 1 << 31
STEP = 1327217885
# Cells of the line of cumulative targets, which let points find their source by an equal join.
CELLS = 1 << 10


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int
) -> DataFrame:
    """Targets per source of ``sizes`` (source, source_size), which has a row per source.

    Sources in code point order, NULL last, take ``weights`` in turn. A target
    stops at ``max_repeats`` times its source's size; the excess is shared again
    by weight among the rest: all others get their weight times one level.
    """
    ordered = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "source_no")
    turn = F.element_at(
        F.array(*map(F.lit, weights)), ((F.col("source_no") % len(weights)) + 1).cast("int")
    )
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.sum("source_size").over(everything) * share
    return (
        sizes.withColumn("source_no", F.row_number().over(ordered) - 1)
        .withColumn("weight", turn.cast("double"))
        .withColumn("room", F.col("source_size") * float(max_repeats))
        .withColumn("left", wanted - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
        .withColumn(
            "open",
            F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        )
        .withColumn("level", F.max(F.col("left") / F.col("open")).over(everything))
        .withColumn("target", F.least("room", F.col("weight") * F.greatest("level", F.lit(0.0))))
        .withColumn("upto", F.sum("target").over(Window.orderBy("source_no")))
        .select("source", "source_no", "source_size", "target", "upto")
    )


def running_total(rows: DataFrame, key: str, place: str, amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over the rows of a key before each row.

    ``place`` orders rows and lies in [0, 1). Keys are split into ranges of it, so
    a key with most of the rows still spreads over many tasks.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("range", F.floor(F.col(place) * parts))
    sums = rows.groupBy(F.col(key).alias("k"), F.col("range").alias("r")).agg(
        F.sum(amount).alias("in_range")
    )
    earlier = Window.partitionBy("k").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("k", "r", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy(key, "range").orderBy(place, amount)
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inner", F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .join(sums, (F.col(key) == F.col("k")) & (F.col("range") == F.col("r")))
        .withColumn(name, F.col("base") + F.col("inner"))
        .drop("range", "inner", "k", "r", "base")
    )


def slot_schedule(targets: DataFrame, count: int) -> DataFrame:
    """``count`` slots: slot, the source_no it goes to, and turn, its number among that source's."""
    in_order = Window.orderBy("source_no")
    reach = targets.where("target > 0").select(
        "source_no",
        (F.lag("upto", 1, 0.0).over(in_order) / F.max("upto").over(Window.partitionBy())).alias("low"),
        (F.col("upto") / F.max("upto").over(Window.partitionBy())).alias("high"),
    )
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))
    reach = reach.select("*", F.explode(cells).alias("cell"))
    slots = targets.sparkSession.range(count).select(
        F.col("id").alias("slot"), (F.col("id") % POINTS * STEP % POINTS / float(POINTS)).alias("point")
    )
    meets = (
        (F.floor(F.col("point") * CELLS) == F.col("cell"))
        & (F.col("point") >= F.col("low"))
        & (F.col("point") < F.col("high"))
    )
    dealt = slots.join(reach, meets).select(
        "slot", "source_no", (F.col("slot") / float(count)).alias("place"), F.lit(1).alias("one")
    )
    return running_total(dealt, "source_no", "place", "one", "turn").select("slot", "source_no", "turn")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.0,
    max_repeats: int = 3,
    keys: tuple[str, ...] = (),
    block_words: int = 1 << 12,
) -> DataFrame:
    """What a mix takes of each row of ``docs`` (doc_id, source, text).

    Returns doc_id, size (words), source, source_size, target, taken (words,
    repeats counted), passes and places, after the columns of ``docs`` named in
    ``keys``. ``passes`` has the words taken in each pass over the source that
    takes any, always the document's first ones, and ``places`` where in the mix
    they stand, from 0 to 1. A document belongs to the block in which it begins.
    The mix holds ``share`` times all words, and each source, however small, its
    target to the word. NULL texts and texts without words have size 0 and nothing
    is taken. Rows with a NULL doc_id or an equal one count as rows of their own.
    """
    rows = stored(
        docs.select(
            *keys,
            F.monotonically_increasing_id().alias("entry"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
        ),
        "sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, max_repeats), "targets")
    count = max(int(targets.agg(F.sum("target")).first()[0] or 0) // block_words, 1)
    known = targets.select(F.col("source").alias("of"), "source_no", "source_size", "target")
    placed = rows.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # The shuffle of each source: documents in the order of a hash of their ids.
    place = (F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)).alias("place")
    begun = running_total(placed.select("*", place), "source_no", "place", "size", "begin")
    begins = F.array(*(F.col("begin") + F.col("source_size") * p for p in range(max_repeats)))
    left = F.round("target").cast("long") - F.col("at")
    passes = (
        begun.select("*", F.posexplode(begins).alias("pass", "at"))
        .withColumn("words", F.greatest(F.least("size", left), F.lit(0).cast("long")))
        .where("pass = 0 OR words > 0")
        .withColumn("block", F.expr(f"at div {block_words}"))
    )
    slots = slot_schedule(targets, count).withColumnRenamed("source_no", "no")
    dealt = passes.join(slots, (F.col("source_no") == F.col("no")) & (F.col("block") == F.col("turn")), "left")
    # Blocks beyond a source's last slot settle its target at the end of the mix.
    stands = F.coalesce((F.col("slot") + F.col("at") % block_words / float(block_words)) / float(count), F.lit(1.0))
    part = F.when(F.col("words") > 0, F.struct("pass", "words", stands.alias("place")))
    row = [*keys, "doc_id", "size", "source", "source_size", "target"]
    return (
        dealt.groupBy("entry", *row)
        .agg(F.sort_array(F.collect_list(part)).alias("parts"))
        .select(
            *row,
            F.aggregate("parts.words", F.lit(0).cast("long"), lambda total, n: total + n).alias("taken"),
            F.col("parts.words").alias("passes"),
            F.col("parts.place").alias("places"),
        )
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time that it is taken.

    Rows come in the order of the mix, cut into as many even stretches as there are
    shuffle partitions. All columns are kept; ``n_chars``, if present, follows the
    text. Where the mix ends within a document, that row holds its first words
    only, joined by spaces. Rows are told apart by keys of their own, so missing
    and repeated ids are safe.
    """
    rows = numbered(docs)
    taken = mix_sources(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), keys=("row",), **settings)
    taken = stored(
        taken.select(F.col("row").alias("key"), "size", F.explode(F.arrays_zip("passes", "places")).alias("part"))
        .select("key", "size", F.col("part.passes").alias("words"), F.col("part.places").alias("place")),
        "mix",
    )
    stretches = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretch = F.least(F.floor(F.col("place") * stretches), F.lit(stretches - 1)).cast("int")
    mixed = rows.join(taken, F.col("row") == F.col("key"))
    mixed = mixed.repartitionById(stretches, stretch).sortWithinPartitions("place", "row")
    first = F.filter(F.split("doc.text", r"[\x20\x09-\x0D]+"), lambda word: word != "")
    text = F.when(F.col("words") >= F.col("size"), F.col("doc.text")).otherwise(
        F.array_join(F.slice(first, 1, F.col("words").cast("int")), " ")
    )
    columns = {name: F.col(f"doc.`{name}`") for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return mixed.select(*(column.alias(name) for name, column in columns.items()))
