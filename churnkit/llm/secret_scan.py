"""Secret scan: credentials in text, told apart by how widely each is copied.

Patterns find candidates; the hash of every candidate's value is then counted
over the whole corpus by distinct repositories and owners.  A value that many
owners carry is a documentation example; one that stays with few owners looks
live.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import pinned, running_totals, table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, and the fewest characters of the value (a group or the match).
# Where a minimum can stand in the pattern itself, the matches are the same.
BASE_KINDS = [("assign", ASSIGN), ("access", r"AKIA[A-Z0-9]{14,}"), ("hex", r"[0-9a-f]{16,}")]
MIN_ASSIGNED = 12
# Further candidates: long tokens that mix cases and digits, as random keys do.
OPAQUE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = [k for k, _ in BASE_KINDS] + ["opaque"]

# Stands round the matches while a text is cut; no pattern matches it.
MARK = "\u0000"
SPAN = "struct<start:bigint,rank:int,end:bigint,value:bigint>"


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut at its matches: gap, match, gap, match, ..., gap."""
    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit("\u0001")), pattern, f"{MARK}$0{MARK}")
    return F.split(marked, MARK, -1)


def candidate_spans(docs: DataFrame, text: str) -> DataFrame:
    """Add ``spans``: every candidate of the column ``text`` with position, kind and value hash.

    Positions are code points, the end exclusive.  Matches of one kind never
    overlap; opaque tokens are sought only outside the other kinds.
    """
    found, out = [], docs.withColumn("rest", F.col(text))
    is_match = lambda i: i % 2 == 1
    for rank, (kind, pattern) in enumerate([*BASE_KINDS, ("opaque", OPAQUE)]):
        out = out.withColumn("pieces", _pieces(F.col("rest" if kind == "opaque" else text), pattern))
        out = out.withColumn("lengths", F.transform("pieces", lambda p: F.char_length(p).cast("bigint")))
        out = out.withColumn("ends", F.when(F.size("pieces") > 1, running_totals(F.col("lengths"))))
        value = (lambda match: F.regexp_extract(match, ASSIGN, 1)) if kind == "assign" else (lambda match: match)
        spans = F.transform("pieces", lambda p, i: F.when(is_match(i), F.struct(
            (F.element_at("ends", i + 1) - F.char_length(p)).alias("start"), F.lit(rank).alias("rank"),
            F.element_at("ends", i + 1).alias("end"), value(p).alias("value"))))
        keep = lambda s: s.isNotNull()
        if kind == "assign":
            keep = lambda s: F.char_length(s["value"]) >= MIN_ASSIGNED
        if kind == "opaque":
            keep = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]")
        hashed = F.transform(F.filter(spans, keep), lambda s: s.withField("value", F.xxhash64(s["value"])))
        out = out.withColumn(f"spans_{kind}", F.when(F.size("pieces") > 1, hashed)
                             .otherwise(F.array()).cast(f"array<{SPAN}>"))
        if kind != "opaque":
            out = out.withColumn("pieces", _pieces(F.col("rest"), pattern))
            blank = F.array_join(F.transform("pieces", lambda p, i: F.when(
                is_match(i), F.repeat(F.lit(" "), F.char_length(p))).otherwise(p)), "")
            out = out.withColumn("rest", F.when(F.size("pieces") > 1, blank).otherwise(F.col("rest")))
        found.append(f"spans_{kind}")
    return out.withColumn("spans", F.array_sort(F.concat(*found))).drop("rest", "pieces", "lengths", "ends", *found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repo_col: str = "source", owner: Column | None = None, example_owners: int = 3) -> DataFrame:
    """One row per document with its secrets, each judged by corpus-wide ownership.

    ``owner`` defaults to the part of the repository name before the first
    slash.  Returns the id and ``secrets``, an array ordered by position of
    (start, rank, end, repos, owners, live): ``rank`` indexes ``KINDS``, and
    ``live`` is true where fewer than ``example_owners`` owners carry the value.
    A widely copied opaque token is no secret and is left out; matches of the
    other kinds are always listed.

    A null text counts as empty and gives an empty array; a null repository
    counts as one repository.  Repeated rows and null ids are kept, one result
    row each.  An empty table gives an empty result.
    """
    repo = F.coalesce(F.col(repo_col).cast("string"), F.lit(""))
    owner = F.substring_index(repo, "/", 1) if owner is None else F.coalesce(owner.cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), repo.alias("repo"), owner.alias("owner"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    rows = candidate_spans(rows, "text").drop("text").withColumn("row", F.monotonically_increasing_id())
    # The scan of all texts runs once; what follows reads only the spans.
    rows = pinned(rows)
    spans = rows.select("row", "repo", "owner", F.explode("spans").alias("span"))
    copies = (spans.select(F.col("span.value").alias("value"), "repo", "owner").distinct()
              .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repos"))
              .groupBy("value").agg(F.sum("repos").alias("repos"), F.count(F.lit(1)).alias("owners")))
    live = F.col("owners") < example_owners
    judged = (spans.withColumn("value", F.col("span.value")).join(copies, "value")
              .where((F.col("span.rank") < len(BASE_KINDS)) | live)
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "span.start", "span.rank", "span.end", "repos", "owners", live.alias("live")))).alias("secrets")))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,repos:bigint,owners:bigint,live:boolean>>")
    return (rows.select("row", "id").join(judged, "row", "left")
            .select(F.col("id").alias(id_col), F.coalesce("secrets", none).alias("secrets")))


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of each kind, where they are and which look live."""
    found = find_secrets(table(spark, root, "documents"))
    count = lambda keep: F.size(F.filter("secrets", keep)).cast("long")
    is_kind = lambda rank: lambda s: s["rank"] == rank
    per_kind = [count(is_kind(rank)).alias(f"n_{kind}") for rank, (kind, _) in enumerate(BASE_KINDS)]
    return found.select(
        "doc_id", *per_kind,
        F.sha2(_listed(F.filter("secrets", lambda s: s["rank"] < len(BASE_KINDS))), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        _listed(F.filter("secrets", lambda s: s["live"])).alias("live_spans"))
