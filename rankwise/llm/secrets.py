"""Secret scanning over all versions of many texts, each distinct text once per rule version."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.llm.common import stored
from rankwise.sources.sinks import written


@dataclass(frozen=True)
class Rule:
    """A pattern whose ``group`` must have ``min_chars`` characters; raise ``version`` with every change."""

    kind: str
    pattern: str
    group: int
    min_chars: int
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)

LEDGER = "blob binary, kind string, version int, spans array<struct<start:long,end:long>>"


def blob_id(text: str = "text") -> Column:
    """Content address: SHA-256 of the text, null as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def scan_new_blobs(docs: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Ledger entries for all pairs of a text and a rule version that ``ledger`` lacks.

    An entry (``LEDGER``) holds the spans found, in code points with the end left out, or
    none. ``docs`` may hold any number of versions of any number of files. Append the result
    to the ledger to have the next run scan only what is new by then.

    Equal texts are merged before the shuffle, so even a text that a third of
    all rows share is scanned once.
    """
    blobs = (docs.select(blob_id().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
             .groupBy("blob").agg(F.first("text").alias("text")))
    rule_id = {r.kind: f"{r.kind}:{r.version}" for r in rules}
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = stored(ledger.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("seen")), "seen-blobs")
        blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))

    new = {r.kind: ~F.array_contains("seen", rule_id[r.kind]) for r in rules}
    matched = blobs.select("blob", "text", "seen", *[
        F.when(new[r.kind], F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))).alias(f"matches_{r.kind}") for r in rules])

    def pieces(rule: Rule) -> Column:
        """Lengths of each match and of the text between it and the match before."""
        matches = F.col(f"matches_{rule.kind}")
        wanted = matches if rule.group == 0 else F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group))
        zipped = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), matches.alias("match"), wanted.alias("wanted"))
        lengths = F.transform(zipped, lambda x, i: F.struct(
            F.lit(rule.kind).alias("kind"), i.alias("i"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("length"),
            (F.length(x["wanted"]) >= rule.min_chars).alias("counts")))
        return F.when(F.size(matches) > 0, F.filter(lengths, lambda x: x["length"].isNotNull())).otherwise(F.array().cast(_PIECES))

    scanned = stored(matched.select(
        "blob", F.array_compact(F.array(*[F.when(new[r.kind], F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")))
                                          for r in rules])).alias("rules"),
        F.concat(*map(pieces, rules)).alias("pieces")), "scanned-blobs")
    so_far = F.expr("sum(gap + length) over (partition by blob, kind order by i rows unbounded preceding)")
    spans = (scanned.select("blob", F.inline("pieces")).withColumn("end", so_far).where("counts")
             .groupBy("blob", "kind").agg(F.sort_array(F.collect_list(
                 F.struct((F.col("end") - F.col("length")).alias("start"), "end"))).alias("spans")))
    return (scanned.select("blob", F.inline("rules")).join(spans, ["blob", "kind"], "left")
            .select("blob", "kind", "version", F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans")))


def scan_into(docs: DataFrame, path: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Bring the ledger in folder ``path`` up to date with ``docs`` and return it.

    Only texts and rule versions that no earlier run has scanned are scanned, so a second run adds
    nothing. A missing folder starts a new ledger. One writer at a time is assumed.
    """
    spark = docs.sparkSession
    known = spark.read.schema(LEDGER).parquet(path) if written(spark, path) else None
    scan_new_blobs(docs, known, rules).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


_PIECES = "array<struct<kind:string,i:int,gap:int,length:int,counts:boolean>>"


def findings(docs: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans`` (``start``, ``rule``: place in ``rules``, ``kind``, ``end``) in order.

    Only entries of the given rule versions count.
    """
    current = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (f"{r.kind}:{r.version}", i)])
    by_blob = stored(
        ledger.withColumn("rule", current[F.concat_ws(":", "kind", "version")]).where("rule is not null")
        .select("blob", "rule", "kind", F.inline("spans"))
        .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("start", "rule", "kind", "end"))).alias("spans")), "secret-spans")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), blob_id().alias("blob")).join(by_blob, "blob", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast("array<struct<start:bigint,rule:int,kind:string,end:bigint>>")).alias("spans")))
