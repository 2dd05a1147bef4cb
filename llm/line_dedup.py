"""Removal of repeated and nearly repeated lines, with the earliest one kept.

Two lines are the same if their trimmed texts are equal. They are near copies if
few edited words (changed, added or left out) turn one into the other and both have at
least ``MIN_WORDS`` words. One edit is allowed, and in longer lines one for every ``WORDS_PER_EDIT``
words of the shorter line.

For one edit, the work is a join on deletion neighbourhoods: each line
emits one hashed key for every word it could lose. Lines within one edit meet under a
common key. The keys hold the position of the lost word, so all lines under one key
are one edit from each other or from the key's owner. Comparing with the earliest of
them is therefore enough, and no list of pairs is built within a group.

An edit leaves at least one half of a line untouched. Only lines that share a half with
a different line therefore emit keys.

Where more edits are allowed, they leave a run of ``RUN`` words or more untouched. Each line keeps one shingle of every such
run, the one at its least word hash, so two near copies share one, at nearly the same place. Lines that do are compared
by their edit distance, first with the earliest and the most repeated candidate, and with the others only if both differ too
much.
Everything runs on built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.tables import join_side, written

MIN_WORDS = 5
WORDS_PER_EDIT = 20
#: Two edits in 40 words leave 38, in three runs; the longest has 13 or more. Longer lines leave longer runs.
RUN = 13
SHINGLE = 7


def _halves(line: Column, n: Column) -> Column:
    """Keys of the first and last half of a line, for the lengths that a line one word longer or shorter uses."""
    low, high = F.floor(n / 2).cast("int"), F.floor((n + 1) / 2).cast("int")
    keys = lambda m: [
        F.xxhash64(F.lit("first"), m, F.call_function("substring_index", line, F.lit(" "), m)),
        F.xxhash64(F.lit("last"), m, F.call_function("substring_index", line, F.lit(" "), -m)),
    ]
    return F.when(n < MIN_WORDS, F.array().cast("array<bigint>")).when(low == high, F.array(*keys(low))).otherwise(F.array(*keys(low), *keys(high)))


def _lines(documents: DataFrame) -> DataFrame:
    """One row per line that isn't blank: its document (id and key), position and trimmed text.

    ``row_key`` tells apart documents that share an id or have none.
    """
    key = F.xxhash64("doc_id", "text")
    split = documents.select("doc_id", key.alias("row_key"), F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    return split.select("doc_id", "row_key", "pos", F.trim("line").alias("line")).where("line <> ''")


def _edit_keys(lines: DataFrame) -> DataFrame:
    """The deletion neighbourhood of each line of (line_key, at, words).

    ``role`` says how a line stands to the key: 0 has one word changed, 1 is the key's own line,
    2 has one word more. ``lost`` is the position of that word, 0 for none. The words' hashes hold
    their positions and are combined by exclusive or, so a key takes the same time for any length.
    """
    n = F.size("words")
    word = lines.select("line_key", "at", n.alias("n"), F.posexplode("words").alias("j", "word"))
    word = word.withColumn("h", F.xxhash64("word", "j")).withColumn("moved", F.xxhash64("word", F.col("j") - 1))
    line = Window.partitionBy("line_key")
    so_far = line.orderBy("j").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    word = word.select(
        "line_key", "at", "n", "j", "h",
        F.expr("bit_xor(h)").over(line).alias("whole"),
        F.expr("bit_xor(moved)").over(line).alias("all_moved"),
        F.expr("bit_xor(h ^ moved)").over(so_far).alias("switched"),
    )
    row = lambda role, lost, *key: F.struct(F.xxhash64(*key).alias("key"), F.lit(role).alias("role"), lost.cast("int").alias("lost"))
    changed = row(0, F.col("j") + 1, F.lit("changed"), "n", "j", F.col("whole").bitwiseXOR(F.col("h")))
    less = F.col("switched").bitwiseXOR(F.col("h")).bitwiseXOR(F.col("all_moved"))
    shorter = row(2, F.col("j") + 1, F.lit("line"), F.col("n") - 1, less)
    own = row(1, F.lit(0), F.lit("line"), "n", "whole")
    rows = F.when(F.col("j") == 0, F.array(changed, shorter, own)).otherwise(F.array(changed, shorter))
    return word.select("line_key", "at", F.explode(rows).alias("k")).select("line_key", "at", "k.*")


def _run_marks(line: Column, n: Column) -> Column:
    """One shingle of every run of a line that may have several edits: hash and place, at the run's least word hash."""
    place = F.lit((1 << 31) - 1)
    # Words and hashes are bound to names, so that they are computed once for a line, not for each of its words.
    bound = lambda value, use: F.transform(F.array(value), use)[0]
    # A word's place takes the low bits of its hash, so the least of a run is one number.
    hashes = lambda words: F.transform(words, lambda w, i: F.xxhash64(w).bitwiseAND(F.bitwise_not(place.cast("bigint"))).bitwiseOR(i.cast("bigint")))
    least = lambda h: F.array_distinct(F.transform(F.sequence(F.lit(1), n - RUN + 1), lambda i: F.array_min(F.slice(h, i, RUN - SHINGLE + 1))))
    at = lambda m: (m.bitwiseAND(place.cast("bigint")) + 1).cast("int")
    marks = lambda words: F.transform(bound(hashes(words), least), lambda m: F.struct(F.xxhash64(F.slice(words, at(m), SHINGLE)).alias("mark"), at(m).alias("place")))
    return F.when(n >= 2 * WORDS_PER_EDIT, bound(F.split(line, " ", -1), marks))


def _within_bound(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Keys of the lines of (line_key, other_key) whose edit distance in words is within the bound."""
    left, right = lines.select("line_key", "words"), lines.select(F.col("line_key").alias("other_key"), F.col("words").alias("other_words"))
    both = pairs.distinct().join(left, "line_key").join(right, "other_key")
    # Each word becomes one of a million characters by its hash, so a string's edit distance is that of the words.
    spelled = lambda words: f"decode(unhex(array_join(transform({words}, w -> lpad(hex(65536 + pmod(xxhash64(w), 983040)), 8, '0')), '')), 'UTF-32')"
    bound = f"least(size(words), size(other_words)) div {WORDS_PER_EDIT}"
    return both.where(F.expr(f"levenshtein({spelled('words')}, {spelled('other_words')}, cast({bound} as int)) >= 0")).select("line_key").distinct()


def _distant_copies(lines: DataFrame, marks: DataFrame) -> DataFrame:
    """Keys of the long lines that have an earlier line within the bound. ``marks`` has line_key, mark and place."""
    at = lines.select("line_key", "at", "copies", F.size("words").alias("n"))
    marks = written(marks.distinct().join(at, "line_key"), "line-dedup-marks")
    # Lengths and places of near copies differ by no more than the bound, which is a fixed share of the length. So lengths
    # are dealt to cells that grow with it, and places to cells as wide as the greatest bound of their length's cell.
    ratio = 1 + 1 / WORDS_PER_EDIT
    length = F.floor(F.log("n") / F.log(F.lit(ratio)))
    wide = lambda length: F.floor(F.pow(F.lit(ratio), length + 1) / WORDS_PER_EDIT) + 1
    around = lambda c: F.explode(F.array(c - 1, c, c + 1))
    own = marks.withColumn("length", length).select("mark", "length", F.floor(F.col("place") / wide(F.col("length"))).alias("cell"), F.struct("at", "line_key").alias("other"), "copies")
    sought = marks.select("line_key", "at", "mark", "place", around(length).alias("length"))
    sought = sought.select("line_key", "at", "mark", "length", around(F.floor(F.col("place") / wide(F.col("length")))).alias("cell"))
    where = ["mark", "length", "cell"]
    pairs = lambda sought, own: sought.join(own, where).where("other.at < at").select("line_key", F.col("other.line_key").alias("other_key"))
    # The earliest line under a mark and the most repeated one settle nearly all others: edited copies lie around a common original.
    leaders = own.groupBy(*where).agg(F.min("other").alias("first"), F.max_by("other", F.struct("copies", "other")).alias("common"))
    leaders = leaders.select(*where, F.explode(F.array_distinct(F.array("first", "common"))).alias("other"))
    found = written(_within_bound(pairs(sought, leaders), lines), "line-dedup-distant")
    return found.union(_within_bound(pairs(sought.join(found, "line_key", "left_anti"), own), lines))


def _near_copies(lines: DataFrame) -> DataFrame:
    """Keys of the lines that have an earlier line within one edit."""
    rows = _edit_keys(lines)
    first = lambda role: F.min(F.when(F.col("role") == role, F.struct("at", "line_key", "lost")))
    meeting = (
        rows.groupBy("key")
        .agg(first(0).alias("changed"), first(1).alias("own"), first(2).alias("longer"), F.min("line_key").alias("a"), F.max("line_key").alias("b"))
        .where("a <> b")
        .drop("a", "b")
    )
    meeting = join_side(written(meeting, "line-dedup-keys"), 150)
    other = F.when(F.col("role") == 0, F.col("changed")).when(F.col("role") == 1, F.col("longer")).otherwise(F.col("own"))
    pairs = rows.join(meeting, "key").withColumn("earlier", other).where("earlier.at < at")
    pairs = pairs.select("line_key", "lost", F.col("earlier.line_key").alias("other_key"), F.col("earlier.lost").alias("other_lost")).distinct()
    # The edit distance itself: without the lost words, both lines must read the same.
    left = lines.select("line_key", "words")
    right = lines.select(F.col("line_key").alias("other_key"), F.col("words").alias("other_words"))
    without = lambda words, lost: f"if({lost} = 0, {words}, concat(slice({words}, 1, greatest({lost} - 1, 0)), slice({words}, {lost} + 1, size({words}))))"
    same = F.expr(f"{without('words', 'lost')} = {without('other_words', 'other_lost')}")
    return pairs.join(left, "line_key").join(right, "other_key").where(same).select("line_key").distinct()


def dedup_lines(documents: DataFrame) -> DataFrame:
    """Documents (doc_id, text) without the lines that an earlier line repeats or nearly repeats.

    Returns the columns of ``documents``, then n_lines and n_removed (which replace columns of
    these names), one row per input row. Lines are ordered by
    doc_id, then by position. Blank lines stay. A null text stays null and an empty one stays
    empty. A document may lose all its lines; its text is then empty. Rows that repeat exactly
    count as one document and are treated alike. Lines are told apart by 64-bit hashes.
    """
    columns = [c for c in documents.columns if c not in ("n_lines", "n_removed")]
    n = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    at = F.struct("doc_id", "row_key", "pos").alias("at")
    found = _lines(documents).select(at, F.xxhash64("line").alias("line_key"), _halves(F.col("line"), n).alias("halves"), _run_marks(F.col("line"), n).alias("marks"))
    found = written(found, "line-dedup-lines")

    repeated = found.groupBy("line_key").agg(F.count("*").alias("n"), F.min("at").alias("first")).where("n > 1").drop("n")
    repeated = join_side(written(repeated, "line-dedup-repeated"), 60)
    later = found.select("line_key", "at").join(repeated, "line_key").where("at > first").select("at")

    half = found.select("line_key", F.explode("halves").alias("half"))
    shared = half.groupBy("half").agg(F.min("line_key").alias("a"), F.max("line_key").alias("b")).where("a <> b").select("half")
    shared = join_side(written(shared, "line-dedup-halves"), 40)
    mark = found.select("line_key", F.explode("marks").alias("m")).select("line_key", "m.*")
    common = mark.groupBy("mark").agg(F.min("line_key").alias("a"), F.max("line_key").alias("b")).where("a <> b").select("mark")
    common = join_side(written(common, "line-dedup-common"), 40)
    mark = mark.join(common, "mark", "left_semi")
    alike = half.join(shared, "half", "left_semi").select("line_key", F.lit(True).alias("half"))
    alike = alike.union(mark.select("line_key", F.lit(False))).groupBy("line_key").agg(F.max("half").alias("half"))
    alike = join_side(written(alike, "line-dedup-alike"), 40)
    first = found.select("line_key", "at").join(alike, "line_key").groupBy("line_key").agg(F.min("at").alias("at"), F.first("half").alias("half"), F.count("*").alias("copies"))
    first = join_side(written(first, "line-dedup-firsts"), 60)
    texts = _lines(documents).select(F.xxhash64("line").alias("line_key"), at, F.split("line", " ", -1).alias("words"))
    texts = written(texts.join(first, ["line_key", "at"]).dropDuplicates(["line_key"]), "line-dedup-texts")
    near = _near_copies(texts.where("half")).union(_distant_copies(texts, mark)).distinct()
    near = join_side(written(near, "line-dedup-near"), 40)
    edited = found.select("line_key", "at").join(near, "line_key", "left_semi").select("at")

    gone = later.union(edited).groupBy(F.col("at.row_key").alias("_row_key")).agg(F.collect_set("at.pos").alias("_gone"))
    gone = written(gone, "line-dedup-gone")
    gone = join_side(gone, 60 + 8 * int(gone.agg(F.avg(F.size("_gone"))).first()[0] or 0))
    lines = F.split("text", "\n", -1)
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_gone", i)), "\n")
    out = documents.select(*columns, F.xxhash64("doc_id", "text").alias("_row_key")).join(gone, "_row_key", "left")
    return out.select(
        *[F.when(F.col("_gone").isNull(), F.col(c)).otherwise(left).alias(c) if c == "text" else c for c in columns],
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"),
    )
