"""Scan documents for credentials incrementally, once per distinct text and rule version.

A *blob* is a text's SHA-256 content hash. A ledger records the rule versions each blob has been
scanned with and their findings. Each run scans only the missing (blob, version) pairs, then joins
the findings back to every row with that content. The ledger stores offsets only, never the secrets.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    first,
    flatten,
    inline,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from retail_marts.llm.expressions import gaps_between, let, text_or_empty
from retail_marts.llm.runtime import eager_shuffle_cleanup, unique_column_name
from retail_marts.llm.tables import read_documents
from retail_marts.operators.joins import lookup_join
from retail_marts.sources.storage import Folder, scratch_path

_LEDGER_SCHEMA = (
    "blob string, versions array<string>,"
    " findings array<struct<version: string, start: int, end: int>>"
)


class SecretRule(NamedTuple):
    """A detection rule that finds leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match is dropped if its capture ``group`` has
    fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """Hash of the rule definition. Changing a rule triggers a rescan of every blob with it."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"[A-Za-z0-9+/=\r\n]*+(?:-----END [A-Z ]{0,40}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{4,128}@"),
    SecretRule(
        "service_token",
        r"(?=[gsx])(?:gh[pousr]_|sk_live_|xox[abprs]-)[A-Za-z0-9-]{20,}",
    ),
)


def update_ledger(
    docs: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES
) -> None:
    """Scan the (text, rule) pairs not yet recorded at the ``ledger`` path and append the results.

    The ledger is append-only and its rows are independent, so interrupted or concurrent runs are
    safe and at worst repeat some work.
    """
    scanned = (
        read_ledger(docs.sparkSession, ledger)
        .groupBy("blob")
        .agg(flatten(collect_list("versions")).alias("seen"))
    )
    versions = _versions(rules)
    pending = (
        docs.groupBy(_content_hash().alias("blob"))
        .agg(first(text_or_empty()).alias("text"))
        .join(scanned, "blob", "left")
        .withColumn("versions", coalesce(array_except(versions, "seen"), versions))
        .filter(size("versions") > 0)
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        _scan_blobs(pending, rules).write.mode("append").parquet(ledger)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Return one row per scan of a ``blob``, with the rule ``versions`` and their ``findings``."""
    Folder(spark, ledger).create()
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger)


def find_secrets(
    docs: DataFrame, ledger: str | None = None, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add or replace ``secrets``: each finding's ``kind``, ``start`` and ``end``, in code points.

    Findings are sorted by start offset, then by rule order, and different kinds may overlap. Only
    ``text`` is read, so the input may contain any paths and historical versions, including
    duplicates. Null text is treated as empty. If no ``ledger`` path is given, a new ledger is
    created in scratch storage.
    """
    spark = docs.sparkSession
    ledger = ledger or scratch_path(spark, "ledger")
    update_ledger(docs, ledger, rules)

    hash_col = unique_column_name(docs, "blob")
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")

    def resolve_kind(finding: Column) -> Column:
        bounds = [finding[name].alias(name) for name in ("start", "end")]
        return struct(kinds[finding["rule"]].alias("kind"), *bounds)

    sorted_findings = sort_array(collect_set(struct("start", "rule", "end")))
    findings = (
        read_ledger(spark, ledger)
        .select(col("blob").alias(hash_col), inline("findings"))
        .withColumn(
            "rule", array_position(_versions(rules), col("version")).cast("int") - 1
        )
        .filter(col("rule") >= 0)
        .groupBy(hash_col)
        .agg(transform(sorted_findings, resolve_kind).alias("secrets"))
    )
    empty_secrets = array().cast(findings.schema["secrets"].dataType)
    joined = lookup_join(
        docs.drop("secrets").withColumn(hash_col, _content_hash()), findings, [hash_col]
    )
    return joined.withColumn("secrets", coalesce("secrets", empty_secrets)).drop(
        hash_col
    )


def redact(text: Column, secrets: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each contiguous run of secrets with a single ``marker``. Null text stays null."""

    def mask_secrets(chars: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            length = gap["end"] - gap["start"]
            return array_join(F.slice(chars, gap["start"] + 1, length), "")

        return array_join(
            transform(gaps_between(secrets, size(chars)), extract_gap), marker
        )

    return when(size(secrets) > 0, let(split(text, ""), mask_secrets)).otherwise(text)


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and a digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        entries = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data_dir), ledger).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _content_hash() -> Column:
    return sha2(text_or_empty(), 256)


def _versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<string>")


def _scan_blobs(pending: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's ``text`` with its pending rule ``versions`` and return ledger rows."""
    no_match = array().cast(
        "array<struct<version:string,step:int,length:int,counts:boolean>>"
    )
    matches_by_rule = [
        when(array_contains("versions", rule.version), _find_matches(rule)).otherwise(
            no_match
        )
        for rule in dict.fromkeys(rules)
    ]
    matches = posexplode_outer(concat(no_match, *matches_by_rule)).alias(
        "number", "match"
    )
    end = (
        F.sum("step")
        .over(Window.partitionBy("blob", "version").orderBy("number"))
        .cast("int")
    )
    finding = struct("version", (col("end") - col("length")).alias("start"), "end")
    return (
        pending.select("blob", "versions", matches)
        .select("blob", "versions", "number", "match.*")
        .withColumn("end", end)
        .groupBy("blob", "versions")
        .agg(collect_list(when(col("counts"), finding)).alias("findings"))
    )


def _find_matches(rule: SecretRule) -> Column:
    """Return the rule ``version``, ``step``, ``length`` and ``counts`` flag for each match.

    Spark returns matches and the text between them, but not their offsets, so ``step`` records the
    distance from the previous match's end to this one's. ``counts`` is true if the capture group
    meets ``min_length``.
    """

    def extract(group: int) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), group)

    def summarize_match(match: Column) -> Column:
        return struct(
            lit(rule.version).alias("version"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("step"),
            F.length(match["whole"]).alias("length"),
            (F.length(match["value"]) >= rule.min_length).alias("counts"),
        )

    def build_match_structs(matches: Column) -> Column:
        def truncate(values: Column) -> Column:
            return when(size(matches) > 0, F.slice(values, 1, size(matches))).otherwise(
                matches
            )

        gaps = truncate(split("text", rule.pattern))
        values = truncate(extract(rule.group))
        zipped = arrays_zip(gaps, matches, values)
        match_structs = zipped.cast(
            "array<struct<gap: string, whole: string, value: string>>"
        )
        return transform(match_structs, summarize_match)

    return let(extract(0), build_match_structs)
