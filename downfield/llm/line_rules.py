"""Line-first cleaning: judge each line, drop those that fail, then judge what is left.

Everything is a column expression over whole texts; no rows are exploded or
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.texts import WHITE_SPACE

SYMBOLS = "[#*$%&|<>]"
# Menu entries that no heading of a text would be, and those that tell a menu in company.
_ENTRY = r"home|menu|search|log ?(?:in|out)|sign ?(?:in|up|out)|next|previous|back to top|share|sitemap"
_LABEL = (
    _ENTRY + r"|(?:our )?(?:products?|services|solutions|team|company)|about(?: us)?|contact(?: us)?|careers|jobs"
    r"|blog|news|events|press|media|videos?|photos|gallery|shop|store|cart|checkout|wishlist|(?:my )?account"
    r"|profile|settings|help|support|faqs?|forums?|community|pricing|plans|features|downloads?|docs"
    r"|documentation|resources|partners|privacy|terms|legal|subscribe|newsletter|register|donate|archives?"
    r"|categories|tags|facebook|twitter|instagram|linkedin|youtube|rss|and"
)
# Requests and marks that sites put around texts.
_FRAGMENT = (
    r"skip to (?:main |the )?(?:content|navigation)|(?:read|learn|show|see|view|load) (?:more|all|less)"
    r"|continue reading|leave a (?:comment|reply)|(?:share|follow us|find us) on \w+|post a comment|reply|print"
    r"|advertisement|sponsored|loading"
)
MENU = rf"(?i)^\W*(?:{_ENTRY}|{_FRAGMENT}|(?:{_LABEL})(?:\W+(?:{_LABEL}))+)\W*$"
COPYRIGHT = r"(?i)^\W*(?:copyright|\(c\)|\u00a9)(?:\W|\(c\)|copyright)*(?:19|20)\d\d\b"
# Bullets, numbers and marks that begin list items, headings and quotes.
ITEM = r"^\s*(?:[-*+\u2022\u2013\u2014#>]+\s|\(?(?:\d{1,3}|[A-Za-z])[.)]\s|\d+(?:\.\d+)+\s)"
# Whole phrases, as texts may well speak of cookies or JavaScript.
NOTICES = (
    "enable javascript",
    "javascript is disabled",
    "javascript is required",
    "requires javascript",
    "we use cookies",
    "uses cookies",
    "use of cookies",
    "accept cookies",
    "accept all cookies",
    "cookie policy",
    "cookie settings",
    "cookie preferences",
    "privacy policy",
    "terms of use",
    "terms of service",
    "all rights reserved",
    "lorem ipsum",
    "click here",
)
# Stops of Latin, Chinese, Arabic and Indic scripts, and what may follow them.
STOPS = ".!?:;,\u2026\u3002\uff01\uff1f\u061f\u06d4\u0964"
CLOSERS = " \r\"')]\u2019\u201d\u00bb"
LONG_LINE = 200
# Notices are no longer than this; a paragraph that holds such a phrase is a text about it.
NOTICE_LENGTH = 300
SHORT_LINE = 40
# Short lines without an end that may stand together above a text, such as title and author.
HEADINGS = 2
_POSITION_BITS = 24


def _symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS))


def _unfinished(line: Column) -> Column:
    """Whether a line ends unlike a sentence or clause."""
    return ~F.contains(F.lit(STOPS), F.right(F.rtrim(line, F.lit(CLOSERS)), F.lit(1)))


def _line_passes(line: Column, max_symbols: float) -> Column:
    """Whether a line with words, seen alone, reads like a part of a text."""
    small = F.lower(line)
    notice = F.lit(False)
    for phrase in NOTICES:
        notice = notice | F.contains(small, F.lit(phrase))
    long = (F.length(line) > LONG_LINE) & _unfinished(line)
    # The mark of a list item or heading is no symbol of its text.
    unmarked = F.regexp_replace(line, F.lit(ITEM), F.lit(""))
    crowded = (_symbols(line) > max_symbols * F.length(line)) & (
        _symbols(unmarked) > max_symbols * F.length(unmarked)
    )
    page = (F.length(line) <= LONG_LINE) & (F.rlike(line, F.lit(MENU)) | F.rlike(line, F.lit(COPYRIGHT)))
    notice = notice & (F.length(line) <= NOTICE_LENGTH)
    return ~(notice | long | crowded | page)


def _is_label(line: Column) -> Column:
    """Whether a line is short and neither ends like a sentence nor is a list item."""
    return (F.length(line) < SHORT_LINE) & _unfinished(line) & ~F.rlike(line, F.lit(ITEM))


def _without_loose_labels(lines: str, labels: str) -> Column:
    """The lines but for labels that head no text: more labels, or nothing, come after them."""

    def heads(i: Column) -> Column:
        found = F.lit(False)
        for k in range(1, HEADINGS + 1):
            found = found | ~F.coalesce(F.get(labels, i + k), F.lit(True))
        return found

    return F.filter(lines, lambda line, i: ~F.get(labels, i) | heads(i))


def _count_repeated(rows: DataFrame, span: int) -> DataFrame:
    """Replace ``words`` by n_repeat_words: those in windows of ``span`` words that occur twice.

    Texts whose window hashes all differ are done at once. Otherwise hashes are
    sorted with their positions packed into the low bits, and comparing
    neighbours dismisses most windows. The rest, and all windows of a text with
    more of them than the bits can count, are compared by their whole 64-bit
    hashes. Each step has a projection of its own, as lambdas would evaluate a
    nested one per element.
    """
    low = (1 << _POSITION_BITS) - 1
    kept = [name for name in rows.columns if name != "words"]
    none = F.array().cast("array<bigint>")

    windows = F.slice("words", 1, F.greatest(F.size("words") - (span - 1), F.lit(0)))
    hashes = F.transform(
        windows, lambda word, i: F.xxhash64(word, *(F.get("words", i + k) for k in range(1, span)))
    )
    packed = F.sort_array(F.transform("hashes", lambda h, i: h.bitwiseOR(F.lit(low)) - i))
    pairs = F.zip_with(
        "packed",
        F.slice("packed", 2, 1 << 30),
        lambda x, after: F.when(
            F.shiftrightunsigned(x.bitwiseXOR(after), _POSITION_BITS) == 0, F.array(x, after)
        ),
    )
    likely = F.array_distinct(F.flatten(F.array_compact(pairs)))
    places = F.when(
        F.size("hashes") <= low, F.transform(likely, lambda x: low - x.bitwiseAND(F.lit(low)))
    ).otherwise(F.sequence(F.lit(0).cast("long"), F.size("hashes") - F.lit(1).cast("long")))
    entries = F.sort_array(
        F.transform(
            "places", lambda i: F.struct(F.get("hashes", i.cast("int")).alias("h"), i.alias("i"))
        )
    )
    repeated = F.filter(
        "entries",
        lambda x, i: F.coalesce(x["h"] == F.get("entries", i + 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get("entries", i - 1)["h"], F.lit(False)),
    )
    covered = F.transform(
        "begins", lambda b, i: F.least(F.lit(span).cast("long"), F.get("begins", i + 1) - b)
    )
    return (
        rows.select("*", hashes.alias("hashes"))
        .withColumn("some", F.size(F.array_distinct("hashes")) < F.size("hashes"))
        .withColumn("packed", F.when(F.col("some"), packed).otherwise(none))
        .withColumn("places", F.when(F.col("some"), places).otherwise(none))
        .select(*kept, entries.alias("entries"))
        .select(*kept, F.sort_array(F.transform(repeated, lambda x: x["i"])).alias("begins"))
        .select(
            *kept,
            F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
        )
    )


def judge_lines(
    docs: DataFrame,
    min_words: int = 50,
    max_repeated: float = 0.5,
    max_symbols: float = 0.1,
    max_lost: float = 0.5,
) -> DataFrame:
    """Counts and verdict per row of ``docs`` (doc_id, text).

    A line with words fails when it consists of menu entries, is or holds a notice
    that sites put on every page, has more than ``max_symbols`` symbols per
    character, equals an earlier line, or doesn't end like a sentence or clause.
    The last rule spares list items, headings (short lines with text below them)
    and lines of middle length, which may be wrapped.
    ``clean_text`` has the lines that passed. ``kept`` is false when the others
    hold more than ``max_lost`` of the text's characters, and when the base rules
    fail: fewer than ``min_words`` words, or more than ``max_repeated`` of them in
    three-word windows that occur twice. NULL and empty texts have no words, so
    they fail. Rows are judged alone, repeated rows too.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    with_words = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _symbols(text).cast("long").alias("n_symbols"),
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
        .alias("words"),
        with_words.alias("lines"),
        F.length(trimmed).alias("n_chars"),
    )
    counted = split.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.array_distinct("lines").alias("own_lines"),
    )
    passed = counted.withColumn(
        "good_lines", F.filter("own_lines", lambda line: _line_passes(line, max_symbols))
    ).withColumn("labels", F.transform("good_lines", _is_label))
    cleaned = _count_repeated(
        passed.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_chars",
            "n_symbols",
            (F.size("lines") - F.size("own_lines")).cast("long").alias("n_dup_lines"),
            F.array_join(_without_loose_labels("good_lines", "labels"), "\n").alias("clean_text"),
            "words",
        ),
        span=3,
    )
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") > max_repeated * F.col("n_words")
    )
    enough = F.length("clean_text") >= (1 - max_lost) * F.col("n_chars")
    return cleaned.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & enough
    )
