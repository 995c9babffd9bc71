"""Incremental secret scanning across file versions, scanning each distinct content once per rule.

Most file versions duplicate earlier content, and most runs overlap with an earlier run. The ledger
therefore identifies each content (a blob) by its hash and each rule by the hash of its definition,
and records which (blob, rule) pairs have been scanned. It stores offsets, never the secrets.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadaudit.llm.rows import content_hash, pack_rows, text_or_empty, unpack_rows
from loadaudit.operators.joins import lookup
from loadaudit.sources.scratch import staged
from loadaudit.sources.store import Append, Clear, Store

SCANS = "secret_scans"
FINDINGS = "secret_findings"

_SCHEMAS = {
    SCANS: "blob binary, rule_versions array<string>",
    FINDINGS: "blob binary, rule_version string, start long, end long",
}


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost, non-overlapping, non-empty matches contain secrets.

    The secret is capture group ``group``, which must end where the match ends; use a lookahead for
    trailing context. Matches whose secret is shorter than ``min_length`` are dropped. Texts without
    the literal ``hint`` are skipped. A span covers only the secret unless ``whole_match`` is set, in
    which case it includes the matched prefix, such as the variable name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str = ""
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule definition that changes whenever any field does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Credential assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20, hint="AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus PEM private keys, JSON Web Tokens, bearer tokens and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,31}-----)?",
        hint="PRIVATE KEY",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", hint=".eyJ"
    ),
    SecretRule(
        "bearer", r"\bBearer ([\w.~+/-]++=*+)", group=1, min_length=20, hint="Bearer "
    ),
    SecretRule(
        "url_password",
        r"://[^\s/:@]++:([^\s/@]++)(?=@)",
        group=1,
        min_length=3,
        hint="://",
    ),
)


class SecretLedger:
    """Tracks completed scans and their findings in two tables of a store."""

    def __init__(self, store: Store, rules: Sequence[SecretRule] = DEFAULT_RULES):
        if not rules:
            raise ValueError("At least one rule is needed")
        self.store = store
        self.rules = list(dict.fromkeys(rules))
        if SCANS not in store:
            store.commit(
                *(
                    Clear(table, StructType.fromDDL(ddl))
                    for table, ddl in _SCHEMAS.items()
                )
            )

    def scan(self, file_versions: DataFrame, path_columns: Sequence[str]) -> DataFrame:
        """Return each row's ``path_columns`` and the ``spans`` of secrets in its full ``text``.

        The path columns identify a row, for example by path and commit. Each span has a ``kind``, a
        ``start`` and an exclusive ``end``, as zero-based code point offsets. Spans are sorted by start,
        then by rule order. Null text is treated as empty, and duplicate rows are preserved.

        Only (blob, rule version) pairs missing from the ledger are scanned. They are recorded in
        the same commit as their findings, so an interrupted run is safe to retry.
        """
        path_hash = xxhash64(*path_columns)
        files = file_versions.select(*path_columns, "text")
        hashed = pack_rows(
            files, blob=content_hash(), holder=path_hash, text=text_or_empty()
        )
        blob_refs = staged(
            hashed.select(col("row").dropFields("text").alias("row"), "blob", "holder")
        )

        unscanned = staged(self._unseen(blob_refs))
        if not unscanned.isEmpty():
            # Include the path hash (holder) in the join key to fetch each blob from only one path.
            blobs = lookup(hashed.drop("row"), unscanned, ["blob", "holder"])
            self.store.commit(
                Append(FINDINGS, self._findings(blobs)), Append(SCANS, unscanned)
            )

        with_spans = lookup(blob_refs, staged(self._spans_by_blob()), "blob", "left")
        return unpack_rows(
            with_spans.withColumn("spans", coalesce("spans", array())), "spans"
        )

    @property
    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules])

    def _unseen(self, blob_refs: DataFrame) -> DataFrame:
        """Return the blobs that need scanning, each with its pending rule versions and one path hash."""
        blobs = blob_refs.groupBy("blob").agg(F.min("holder").alias("holder"))
        # The collected list is bounded: a blob has at most one entry per rule version ever used.
        all_versions = flatten(collect_list("rule_versions"))
        scanned = self.store.read(SCANS).groupBy("blob").agg(all_versions.alias("seen"))
        missing = array_except(self._versions, coalesce("seen", array()))
        unscanned = lookup(blobs, scanned, "blob", "left").select(
            "blob", "holder", missing.alias("rule_versions")
        )
        return unscanned.filter(size("rule_versions") > 0)

    def _findings(self, blobs: DataFrame) -> DataFrame:
        """Locate secrets with a running sum of gap and match lengths, as Spark returns no match offsets."""
        matches = blobs.select(
            "blob", inline(concat(*map(_matches, self.rules)))
        ).distinct()
        end = F.sum("advance").over(
            Window.partitionBy("blob", "rule_version").orderBy("number")
        )
        return (
            matches.withColumn("end", end)
            .filter("long_enough")
            .select(
                "blob",
                "rule_version",
                (col("end") - col("length")).alias("start"),
                "end",
            )
        )

    def _spans_by_blob(self) -> DataFrame:
        """Group the current rules' findings by blob. Older versions' findings stay stored but are ignored."""
        rule_number = array_position(self._versions, col("rule_version")).cast("int")
        current = (
            self.store.read(FINDINGS)
            .withColumn("rule", rule_number)
            .filter(col("rule") > 0)
        )
        kinds = lit([rule.kind for rule in self.rules])
        spans = transform(
            sort_array(collect_list(struct("start", "rule", "end"))),
            lambda span: struct(
                element_at(kinds, span.rule).alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )
        return current.groupBy("blob").agg(spans.alias("spans"))


def _matches(rule: SecretRule) -> Column:
    """Return a rule's matches in a blob it has not scanned, with each end offset relative to the previous."""
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    matches = transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        lambda segment, index: struct(
            lit(rule.version).alias("rule_version"),
            index.alias("number"),
            (length(segment["gap"]) + length(segment["match"])).alias("advance"),
            length(segment["match" if rule.whole_match else "secret"]).alias("length"),
            (length(segment["secret"]) >= rule.min_length).alias("long_enough"),
        ),
    )
    needs_scan = array_contains("rule_versions", rule.version)
    return when(
        needs_scan & text.contains(rule.hint) & text.rlike(rule.pattern), matches
    ).otherwise(array())
