"""Document fingerprints: a Merkle tree over sections, paragraphs and word runs.

Equal roots mean equal texts.  Where roots differ, the branches that differ
locate the edit, and the share of word runs in common says how alike the
texts still are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.common import table

RUN_WORDS = 5
MIN_LONG, MAX_LONG = -(1 << 63), (1 << 63) - 1
# Bytes of text that one task puts in order.
RANGE_BYTES = 128 << 20


def merkle_tree(text: Column) -> Column:
    """The tree of a text column: an array of sections, each an array of paragraphs.

    Sections end at blank lines, paragraphs at line ends.  A paragraph has a
    ``node``, its SHA-256, and the hashes of its ``runs`` of words.  A null
    text counts as empty.
    """
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), r"(?<=\n)(?=\n)"), lambda section: F.split(section, "\n"))
    return F.transform(sections, lambda section: F.transform(section, lambda line: F.struct(
        F.sha2(line, 256).alias("node"), word_runs(F.split(line, " ")).alias("runs"))))


def word_runs(words: Column) -> Column:
    """Hashes of runs of words, five long on average.

    A run ends after a word whose own hash says so, so words put in or taken
    out change only the runs around them.
    """
    given = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)  # computes a value once
    ends = lambda own: F.filter(F.sequence(F.lit(1), F.size(own)), lambda i: (
        F.pmod(F.hash(F.element_at(own, i)), F.lit(RUN_WORDS)) == 0) | (i == F.size(own)))
    run = lambda own, stops: F.transform(stops, lambda end, i: F.hash(F.slice(
        own, F.coalesce(F.get(stops, i - 1), F.lit(0)) + 1, end - F.coalesce(F.get(stops, i - 1), F.lit(0)))))
    return given(words, lambda own: given(ends(own), lambda stops: run(own, stops)))


def tree_root(tree: Column) -> Column:
    """SHA-256 over the sections' hashes, which are SHA-256 over those of their paragraphs."""
    nodes = F.transform(tree, lambda section: F.sha2(F.array_join(F.transform(section, lambda p: p["node"]), ","), 256))
    return F.sha2(F.array_join(nodes, ","), 256)


def tree_text(tree: Column) -> Column:
    """The tree as text: root, then sections by ``/``, paragraphs by ``.`` and runs by spaces."""
    return F.concat_ws("/", tree_root(tree), F.array_join(F.transform(tree, lambda section: F.array_join(
        F.transform(section, lambda p: F.array_join(p["runs"].cast("array<string>"), " ")), ".")), "/"))


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Where an edit lies: (section, paragraph) places, from 0, whose nodes are not the same."""
    places = lambda tree: F.flatten(F.transform(tree, lambda section, s: F.transform(
        section, lambda p, i: F.struct(s.alias("section"), i.alias("paragraph"), p["node"].alias("node")))))
    differ = F.concat(F.array_except(places(one), places(other)), F.array_except(places(other), places(one)))
    return F.array_sort(F.array_distinct(F.transform(differ, lambda p: F.struct(p["section"], p["paragraph"]))))


def tree_runs(tree: Column) -> Column:
    """The distinct run hashes of a tree."""
    return F.array_distinct(F.flatten(F.transform(tree, lambda section: F.flatten(
        F.transform(section, lambda p: p["runs"])))))


def likeness(runs: Column, other_runs: Column) -> Column:
    """Share, 0 to 1, of the distinct word runs that two fingerprints have in common.

    An empty or null text has one run, the empty one, so two of them are alike.
    """
    return 2.0 * F.size(F.array_intersect(runs, other_runs)) / (F.size(runs) + F.size(other_runs))


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``next_text``, the text of the next id in ascending order; after the last comes the first.

    Ids are cut into ranges of about equal counts, one task each, and every
    range also gets the first document of the next one, so texts move once and
    no task sees them all.  Null ids come first; repeated ids go by text.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(MIN_LONG))
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"), key.alias("key"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    bits = max(1, (wanted - 1).bit_length())
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = rows.agg(F.percentile_approx("key", shares, max(10_000, 4 << bits))).first()[0]
    if bounds is None:
        return rows.withColumn("next_text", F.col("text")).drop("key")
    ends = F.lit([*bounds])
    # Binary search for the number of range ends below the key.
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(bits))])
    part = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.element_at(ends, at + step) < F.col("key"), at + step).otherwise(at))
    firsts = {r.part: r.first for r in rows.select("key", part.alias("part")).groupBy("part")
              .agg(F.min("key").alias("first")).collect()}
    order = sorted(firsts)
    before = {p: order[i - 1] for i, p in enumerate(order)}
    first_of = F.lit([firsts.get(p, MAX_LONG) for p in range(1 << bits)])
    range_before = F.lit([before.get(p, 0) for p in range(1 << bits)])
    rows = rows.withColumn("part", part)
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.element_at(range_before, F.col("part") + 1).alias("part"), F.lit(True).alias("guest"))
    is_first = F.col("key") == F.element_at(first_of, F.col("part") + 1)
    placed = rows.withColumn("place", F.explode(F.when(is_first, F.array(own, guest)).otherwise(F.array(own)))) \
        .select(id_col, "text", "key", "place.part", "place.guest")
    in_order = Window.partitionBy("part").orderBy("guest", "key", "text")
    return placed.withColumn("next_text", F.lead("text").over(in_order)) \
        .where(~F.col("guest")).select(id_col, "text", "next_text")


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them.

    The edit replaces the last quarter of a text by the start of the next
    document, so the fingerprints should stay alike, while the next
    document's own should not be.  Null texts count as empty.
    """
    docs = with_next_text(table(spark, root, "documents"))
    n, quarter = F.col("n_chars"), F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.left("text", n - quarter), F.left("next_text", quarter))
    docs = docs.withColumn("n_chars", F.char_length("text")).withColumn("edited", edited)
    docs = docs.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        merkle_tree(F.col("text")).alias("tree"), merkle_tree(F.col("edited")).alias("edited_tree"),
        merkle_tree(F.col("next_text")).alias("next_tree"))
    docs = docs.withColumns({f"{name}runs": tree_runs(F.col(f"{name}tree")) for name in ("", "edited_", "next_")})
    return docs.select(
        "doc_id", "n_chars", "edited_sha256", tree_text(F.col("tree")).alias("fingerprint"),
        tree_text(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("runs"), F.col("edited_runs")).alias("near_edited"),
        likeness(F.col("runs"), F.col("next_runs")).alias("near_next"))
