"""Line de-duplication: later lines that repeat an earlier line with few edits go, the first stays.

A line goes if an equal line starts earlier, in the order of document id and line number, and a
line of ``MIN_CHARS`` or more also if a similar one does; lines are judged on the input, not on
what is left. Lines of ``MIN_WORDS`` or more words are compared word by word, shorter ones
character by character, and each kind with its own only. Two lines are similar if inserting,
deleting or replacing one unit for every ``UNITS_PER_EDIT`` of the shorter line, and at most
``MAX_EDITS``, turns one into the other.

With t edits allowed, a line is split into t + 1 segments, one of which every similar line holds
unchanged. Segments are indexed with their number and the line's length; each line looks up its
own parts of that size, for every length that a similar shorter line can have and at every place
to which the edits can move the segment. A banded, bit-parallel edit distance decides.

Equal lines (compared by a 64-bit hash) count once, so a line that millions of documents share
costs one comparison; words are compared by 32-bit hash. Lines that share a segment are not all held
against each other, but against two of them: the earliest, which many repeat, and a central one, which
shares most with the others. Two lines that both differ from the central one by more than a few edits
can only be similar if they have a difference in common, as an edit changes at most ``GRAM`` runs of
``GRAM`` units. So lines left open are held against earlier ones with a common difference. If these are
more than ``MAX_SHARED``, they are first held against two of their own again.

Documents that lose their last line with a word are dropped as copies. Null text stays null and
blank lines stay; extra columns pass through unchanged. Rows that repeat a document id
are cleaned alike, by their first copy's lines; rows without an id lose nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import SPACE_CHARS, SPACES, free_name, let, read, saved

MIN_CHARS = 20
MIN_WORDS = 10
UNITS_PER_EDIT = 10
MAX_EDITS = 3
# Characters of East Asian scripts, which write no spaces; each counts as a word.
EAST_ASIAN = r"[\x{2E80}-\x{D7FF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"
# Units in the runs by which lines are told apart.
GRAM = 3
# Lines with a common difference that are all held against each other.
MAX_SHARED = 1000
# How often larger groups are held against two of their lines only.
MAX_ROUNDS = 3
# Keys of 8 bytes each that may be sent to every executor, 32 MB in all; more are joined by a shuffle.
MAX_BROADCAST = 4_000_000


def _chars(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def within_edits(a: Column, b: Column, edits: int = 1) -> Column:
    """Whether two texts lie within ``edits`` edits of each other."""
    return units_within_edits(_chars(a), _chars(b), edits)


def units_within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two arrays lie within ``edits`` inserted, deleted or replaced elements of each other.

    Bit d of ``state[e]`` tells whether, after the elements of ``b`` read so far, ``a`` can be
    ``d - edits`` elements ahead at a cost of at most e edits.
    """
    full = (1 << (2 * edits + 1)) - 1
    begin = [1 << edits]
    for _ in range(edits):
        begin.append((begin[-1] | begin[-1] << 1) & full)

    def matches(own: Column, other: Column) -> Column:
        def mask(c: Column, j: Column) -> Column:
            bits = F.lit(0)
            for d in range(2 * edits + 1):
                same = F.when(j + d - edits >= 0, F.get(own, j + d - edits) == c)
                bits = bits + F.when(same, 1 << d).otherwise(0)
            return bits
        return F.transform(other, mask)

    def step(state: Column, mask: Column) -> Column:
        new = [state[0].bitwiseAND(mask)]
        for e in range(1, edits + 1):
            replaced_or_extra = state[e - 1].bitwiseOR(F.shiftright(state[e - 1], 1))
            missing = F.shiftleft(new[e - 1], 1).bitwiseAND(F.lit(full))
            new.append(state[e].bitwiseAND(mask).bitwiseOR(replaced_or_extra).bitwiseOR(missing))
        return F.array(*new)

    ahead = F.size(a) - F.size(b) + edits
    reached = let(a, lambda own: F.aggregate(matches(own, b), F.array(*map(F.lit, begin)), step)[edits])
    return F.when(ahead.between(0, 2 * edits), F.call_function("shiftright", reached, ahead).bitwiseAND(F.lit(1)) == 1) \
        .otherwise(False)


def _lines(docs: DataFrame) -> DataFrame:
    """(doc, line_no, line, h) of every line with a word."""
    return (docs.select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.btrim("line", F.lit(SPACE_CHARS)) != "")
            .withColumn("h", F.xxhash64("line")))


def _units(line: Column) -> Column:
    """Hashes of the words of a line, or of its characters if it has few words."""
    words = F.when(line.rlike(EAST_ASIAN), F.split(line, f"{SPACES}|(?<={EAST_ASIAN})")).otherwise(F.split(line, SPACES))
    units = let(F.filter(words, lambda w: w != ""), lambda w: F.when(F.size(w) >= MIN_WORDS, w).otherwise(_chars(line)))
    return F.transform(units, lambda u: F.hash(u))


def _allowed(n: Column) -> Column:
    """Edits allowed where the shorter line has ``n`` units."""
    return F.least(F.lit(MAX_EDITS), F.floor(n / UNITS_PER_EDIT).cast("int"))


def _places(edits: int, longer: int, own: bool) -> Column:
    """(segment, shift) of the parts under which a line is indexed, or looks for lines shorter by ``longer``."""
    found = []
    for i in range(edits + 1):
        after = edits - i  # edits before segment i shift it by i at most, those behind it by the rest
        shifts = [0] if own else range(max(-i, longer - after), min(i, longer + after) + 1)
        found += [F.struct(F.lit(i).alias("i"), F.lit(shift).alias("shift")) for shift in shifts
                  if own or longer or shift]  # lines of equal length already meet where both are indexed
    return F.array(*found) if found else F.array().cast("array<struct<i:int,shift:int>>")


def _roles(n: Column) -> Column:
    """What a line of ``n`` units does: it is indexed, and looks for lines of its length or shorter ones."""
    def role(longer: int, own: bool) -> Column:
        return F.struct(_allowed(n - longer).alias("edits"), F.lit(longer).alias("longer"), F.lit(own).alias("own"))
    return F.filter(F.array(role(0, True), *[role(d, False) for d in range(MAX_EDITS + 1)]),
                    lambda r: (r["edits"] > 0) & (r["longer"] <= r["edits"]))


def _parts(lines: DataFrame) -> DataFrame:
    """(h, first, own, key) for each part under which a line is indexed (``own``) or looks for others."""
    lines = lines.select("h", "first", "units", F.explode(_roles(F.size("units"))).alias("role"))
    edits, longer, own = F.col("role.edits"), F.col("role.longer"), F.col("role.own")
    places = F.coalesce(*[F.when((edits == e) & (longer == d) & (own == o), _places(e, d, o))
                          for e in range(1, MAX_EDITS + 1) for d in range(e + 1) for o in (True, False) if d == 0 or not o])
    size = F.size("units") - longer
    begin = F.floor(size * F.col("p.i") / (edits + 1)).cast("int")
    length = F.floor(size * (F.col("p.i") + 1) / (edits + 1)).cast("int") - begin
    at = F.greatest(begin + F.col("p.shift"), F.lit(0))
    part = F.slice("units", at + 1, F.greatest(length, F.lit(0)))
    return lines.select("h", "first", "role", "units", F.explode(places).alias("p")).select(
        "h", "first", "role.own", F.xxhash64(size, "p.i", part).alias("key"))


def _where_key(rows: DataFrame, keys: DataFrame, key: str = "key") -> DataFrame:
    """``rows`` joined with a saved table of unique keys."""
    return rows.join(F.broadcast(keys) if keys.count() <= MAX_BROADCAST else keys, key)


def _grams(units: Column) -> Column:
    return F.transform(units, lambda u, i: F.hash(u, *[F.get(units, i + n) for n in range(1, GRAM)]))


def _differences(line: Column, base: Column, base_id: Column) -> Column:
    """Keys under which a line is ``held``, and by which its similar ones are ``sought``, among those that share a base.

    Similar lines lack at most ``most`` of each other's differences from the base. So if one of them has
    more, the least ``most + 1`` of both have one in common. Lines with few differences are also found by their number.
    """
    most = _allowed(F.size(line)) * GRAM

    def keys(sign: int, found: Column) -> Column:
        return F.transform(F.slice(F.sort_array(found), F.lit(1), most + 1), lambda g: F.xxhash64(base_id, F.lit(sign), g))

    def both(grams: Column) -> Column:
        more, less = F.array_except(grams["line"], grams["base"]), F.array_except(grams["base"], grams["line"])
        return F.struct(keys(1, more).alias("more"), keys(-1, less).alias("less"), (F.size(more) + F.size(less)).alias("n"))

    def ways(d: Column) -> Column:
        more, less = d["more"], d["less"]
        # Without a common difference, both lines together have at most 2 * most.
        left = 2 * most - d["n"]
        few = (F.size(more) <= most) & (F.size(less) <= most)
        size_key = lambda n: F.xxhash64(base_id, n)
        held = F.concat(more, less, F.when(few, F.array(size_key(d["n"]))).otherwise(F.array().cast("array<bigint>")))
        every = F.concat(more, less, F.transform(F.sequence(F.lit(0), F.greatest(left, F.lit(0))), size_key))
        return F.struct(held.alias("held"), F.when(F.size(more) > most, more).when(F.size(less) > most, less).otherwise(every).alias("sought"))

    return let(F.struct(_grams(line).alias("line"), _grams(base).alias("base")), lambda grams: let(both(grams), ways))


def _compared(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct ``pairs`` of lines (a, b) with both texts, and which of the two goes as ``later`` if they are similar."""
    ends = saved(pairs.select(F.explode(F.array("a", "b")).alias("h")).distinct(), "lines-ends")
    texts = saved(_where_key(lines.select("h", "first", "units"), ends, "h"), "lines-text")
    both = pairs.join(texts.toDF("a", "first", "left"), "a").join(texts.toDF("b", "other", "right"), "b")
    left, right = F.col("left"), F.col("right")
    most = _allowed(F.least(F.size(left), F.size(right)))
    # Every edit changes one unit at most: a cheap test before the exact one.
    close = ((F.abs(F.size(left) - F.size(right)) <= most)
             & (F.size(F.array_except(left, right)) <= most) & (F.size(F.array_except(right, left)) <= most))
    near = F.coalesce(*[F.when(most == e, units_within_edits(left, right, e)) for e in range(1, MAX_EDITS + 1)])
    return both.withColumn("later", F.when(close & near, F.when(F.col("other") < F.col("first"), F.col("a")).otherwise(F.col("b"))))


def _against_two(members: DataFrame) -> DataFrame:
    """Pairs of each line with the earliest of its group, and with the one that shares most (``central``)."""
    sizes = members.groupBy("key").count()
    shares = members.join(sizes, "key").groupBy("h").agg(F.sum("count").alias("shares"))
    ends = members.join(shares, "h").groupBy("key").agg(
        F.min_by("h", "first").alias("earliest"), F.max_by("h", F.struct("shares", "h")).alias("central"))
    two = F.array(F.struct(F.col("earliest").alias("b"), F.lit(False).alias("central")),
                  F.struct(F.col("central").alias("b"), F.lit(True).alias("central")))
    return (members.join(ends, "key").select(F.col("h").alias("a"), F.inline(two)).where("a != b")
            .groupBy("a", "b").agg(F.max("central").alias("central")))


def _similar_to_earlier(lines: DataFrame, max_shared: int) -> DataFrame:
    """(h) of every line that is similar to an earlier one; ``lines`` has one row for each text."""
    parts = _parts(lines)
    # One sum counts the rows of a key and, above bit 40, those that are indexed.
    counted = parts.groupBy("key").agg(F.sum(F.when(F.col("own"), (1 << 40) + 1).otherwise(1)).alias("n"))
    shared = saved(counted.where(F.col("n") > (1 << 40) + 1).select("key"), "lines-shared")
    members = saved(_where_key(parts.select("key", "h", "first"), shared).distinct(), "lines-members")
    found = lines.select("h").limit(0)
    for last in [False] * MAX_ROUNDS + [True]:
        keys = F.when(F.col("central"), _differences(F.col("left"), F.col("right"), F.col("b")))
        begun = saved(_compared(lines, saved(_against_two(members), "lines-pairs"))
                      .select("a", "first", "later", keys.alias("keys")), "lines-begun")
        found = saved(found.union(begun.where("later is not null").select("later")).distinct(), "lines-found")
        sought = saved(begun.join(found.toDF("a"), "a", "left_anti").select(F.explode("keys.sought").alias("key"), "a", "first")
                       .distinct(), "lines-sought")
        held = begun.select(F.explode("keys.held").alias("key"), F.col("a").alias("h"), "first")
        members = saved(_where_key(held, saved(sought.select("key").distinct(), "lines-keys")).distinct(), "lines-members")
        sizes = members.groupBy("key").count().where("count > 1")
        few = F.lit(True) if last else F.col("count") <= max_shared
        rivals = members.join(sizes.where(few), "key").select("key", F.col("h").alias("b"), F.col("first").alias("rival"))
        pairs = saved(sought.join(rivals, "key").where("rival < first").select("a", "b").distinct(), "lines-pairs")
        found = found.union(saved(_compared(lines, pairs).where("later is not null").select("later").distinct(), "lines-found"))
        crowded = saved(sizes.where(~few).select("key"), "lines-crowded")
        if crowded.isEmpty():
            break
        members = saved(_where_key(members, crowded), "lines-members")
    return found.distinct()


def later_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 max_shared: int = MAX_SHARED) -> DataFrame:
    """(doc, line_no) of every line that repeats or nearly repeats an earlier one."""
    lines = _lines(docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")))
    long_enough = F.when(F.length("line") >= MIN_CHARS, F.col("line"))
    firsts = saved(lines.groupBy("h").agg(F.min(F.struct("doc", "line_no", long_enough.alias("line"))).alias("f"))
                   .select("h", F.struct("f.doc", "f.line_no").alias("first"), _units(F.col("f.line")).alias("units")), "lines-first")
    beaten = saved(_similar_to_earlier(firsts.where("units is not null"), max_shared), "lines-beaten")
    return (lines.select("doc", "line_no", "h")
            .join(firsts.select("h", "first").join(beaten.withColumn("beaten", F.lit(True)), "h", "left"), "h")
            .where(F.col("beaten") | (F.struct("doc", "line_no") != F.col("first")))
            .select("doc", "line_no"))


def mark_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the numbers of the lines to remove, as the last column; null where none goes."""
    gone, key = free_name(docs, "repeated_lines"), free_name(docs, "doc_key")
    # Saved, so that Spark knows its size and need not move the texts to join it if it is small.
    found = saved(later_copies(docs, doc_id, text).groupBy("doc").agg(F.collect_set("line_no").alias(gone)), "lines-gone")
    return docs.join(found.withColumnRenamed("doc", key), F.col(doc_id) == F.col(key), "left").drop(key)


def _left(text: Column, gone: Column) -> Column:
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(gone, i))
    return F.when(gone.isNull(), text).otherwise(F.array_join(kept, "\n"))


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated lines, and without the documents of which nothing is left."""
    marked = mark_repeats(docs, doc_id, text)
    gone = F.col(marked.columns[-1])
    cleaned = marked.withColumn(text, _left(F.col(text), gone))
    return cleaned.where(gone.isNull() | (F.btrim(text, F.lit(SPACE_CHARS)) != "")).select(*docs.columns)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of lines, of removed lines, and the text that stays."""
    marked = mark_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    gone = F.col("repeated_lines")
    return marked.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"),
                         F.coalesce(F.size(gone), F.lit(0)).alias("n_removed"),
                         _left(F.col("text"), gone).alias("text"))
