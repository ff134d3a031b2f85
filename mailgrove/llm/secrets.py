"""Secret scans over all versions of many files, with a ledger of what was scanned before.

Every version is addressed by the SHA-256 of its text. The ledger holds, per blob, which
rules have scanned it and what they found. A scan reads each distinct blob once, runs only
the rules (a name and a version) that the ledger lacks for it, appends the findings and joins
them back to every path that has the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailgrove.llm.columns import free_name
from mailgrove.plans.tables import table_path
from mailgrove.session import new_output_dir
from mailgrove.sinks import path_exists, write_table

LEDGER_SCHEMA = "blob string, rules array<string>, findings array<struct<rule:string,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` that do not overlap, of which those count whose ``group`` has ``least`` characters."""

    name: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


# Credentials given a value, access keys, and long runs of hexadecimal digits.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)


def _measured(text: Column, rule: Rule, matches: Column) -> Column:
    """Per match, the characters before it (from the last match on), its length, and whether it counts."""
    return F.when(F.size(matches) > 0, F.arrays_zip(
        F.slice(F.transform(F.split(text, rule.pattern, -1), F.length), F.lit(1), F.size(matches)).alias("gap"),
        F.transform(matches, F.length).alias("length"),
        F.transform(matches, lambda m: F.length(
            F.regexp_extract(m, rule.pattern, rule.group) if rule.group else m) >= rule.least).alias("counts")))


def find_spans(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row (blob, rule, start, end) per finding in ``blobs`` (blob, text, missing); repeated rows count once.

    ``missing`` lists the keys of the rules to run. Positions count code points from 0, and
    the end is exclusive.
    """
    matched = blobs.select("blob", "text", *(
        F.when(F.array_contains("missing", r.key), F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))).alias(r.name)
        for r in rules))
    parts = matched.where(" or ".join(f"size({r.name}) > 0" for r in rules)).select("blob", F.explode(F.array(*(
        F.struct(F.lit(r.key).alias("rule"), _measured(F.col("text"), r, F.col(r.name)).alias("parts"))
        for r in rules))).alias("x"))
    each = parts.select("blob", "x.rule", F.posexplode("x.parts").alias("at", "part")).select(
        "blob", "rule", "at", "part.*").dropDuplicates(["blob", "rule", "at"])
    so_far = Window.partitionBy("blob", "rule").orderBy("at")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return each.withColumn("end", end).where("counts").select(
        "blob", "rule", (F.col("end") - F.col("length")).alias("start"), "end")


def scan_versions(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Scan ``versions`` (id, text) and return (id, blob) of them all and the findings per blob.

    ``id`` tells one version of one path from all others. Null texts count as empty. The
    ledger is a table at ``ledger_path``, made if it is not there; only this function's
    appended rows change it, so a scan that fails before its append is simply run again.
    """
    spark = versions.sparkSession
    folder = new_output_dir(spark, "secret-scan")
    texts = versions.select("id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "blob", F.sha2("text", 256))
    addressed = write_table(texts.select("id", "blob"), f"{folder}/versions")
    firsts = addressed.groupBy("blob").agg(F.min("id").alias("id"))
    every_rule = F.array(*(F.lit(r.key) for r in rules))
    if path_exists(spark, ledger_path):
        seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).groupBy("blob").agg(
            F.flatten(F.collect_list("rules")).alias("seen"))
        firsts = firsts.join(seen, "blob", "left").withColumn(
            "missing", F.array_except(every_rule, F.coalesce("seen", F.array().cast("array<string>")))).drop("seen")
    else:
        firsts = firsts.withColumn("missing", every_rule)
    unseen = write_table(firsts.where(F.size("missing") > 0), f"{folder}/unseen")
    # The id picks one of many copies; it may be null or stand for several texts, so the blob must agree too.
    chosen = unseen.select(F.col("id").alias("first_id"), F.col("blob").alias("first_blob"), "missing")
    scanned = texts.join(chosen.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("first_id")) & (
        F.col("blob") == F.col("first_blob"))).select("blob", "text", "missing")
    spans = find_spans(scanned, rules).groupBy("blob").agg(
        F.sort_array(F.collect_list(F.struct("rule", "start", "end"))).alias("findings"))
    unseen.join(spans, "blob", "left").select(
        "blob", F.col("missing").alias("rules"), F.coalesce("findings", F.array().cast(
            "array<struct<rule:string,start:bigint,end:bigint>>")).alias("findings")).write.mode("append").parquet(ledger_path)
    current = [r.key for r in rules]
    findings = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.size("findings") > 0).select(
        "blob", F.inline("findings")).where(F.col("rule").isin(current)).distinct()
    return addressed, findings


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind))


def secret_report(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per version of ``versions`` (id, text): id, a count ``n_<rule>`` per rule, and all spans.

    ``spans`` joins kind:start:end by commas, in order of start and then of the rules.
    """
    addressed, findings = scan_versions(versions, ledger_path, rules)
    order = F.array_position(F.array(*(F.lit(r.key) for r in rules)), F.col("rule"))
    spans = findings.withColumn("kind", F.split_part("rule", F.lit("@"), F.lit(1))).groupBy("blob").agg(
        F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "end", "kind"))).alias("found"))
    report = spans.select("blob", _joined(F.col("found")).alias("spans"), *(
        _count(r.name).alias(f"n_{r.name}") for r in rules))
    return addressed.join(report, "blob", "left").select("id", *(
        F.coalesce(f"n_{r.name}", F.lit(0)).cast("bigint").alias(f"n_{r.name}") for r in rules),
        F.coalesce("spans", F.lit("")).alias("spans"))


def redact(docs: DataFrame, report: DataFrame, id_col: str, text_col: str, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every reported span of its text replaced by ``mask``; touching or overlapping spans become one."""
    spans, name = (free_name(docs, x) for x in ("spans", "found_in"))
    edges = F.transform(F.filter(F.split(spans, ","), lambda s: s != ""), lambda s: F.struct(
        F.split_part(s, F.lit(":"), F.lit(2)).cast("int").alias("start"),
        F.split_part(s, F.lit(":"), F.lit(3)).cast("int").alias("end")))
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    text = F.col(text_col)
    masked = F.aggregate(edges, state, lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["start"] >= a["at"], F.concat(
            a["text"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mask))).otherwise(a["text"]).alias("text")),
        lambda a: F.concat(a["text"], F.substring(text, a["at"] + 1, F.length(text))))
    found = report.where("spans != ''").select(F.col("id").alias(name), F.col("spans").alias(spans))
    joined = docs.join(found, F.col(id_col) == F.col(name), "left")
    return joined.withColumn(text_col, F.when(F.col(spans).isNull(), text).otherwise(masked)).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every whole document, with a digest of the spans that the basic rules find."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    report = secret_report(docs.select(F.col("doc_id").alias("id"), "text"), new_output_dir(spark, "secret-ledger"))
    return report.select(F.col("id").alias("doc_id"), "n_assign", "n_access", "n_hex",
                         F.sha2("spans", 256).alias("base_sha256"), "spans")
