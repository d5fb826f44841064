"""Incremental secret scanning backed by a content-addressed ledger.

The text of each document version is a blob, identified by its SHA-256. The ledger records every scanned (blob, rule
version) pair, along with any spans found. A scan only processes missing pairs, so duplicates and unchanged versions
cost one hash, and changing a rule reruns only that rule. Findings are then joined back to every row with the same
content hash. The ledger stores only offsets, never secret values.
"""

import codecs
import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from patronage.llm.columns import fields_except, let, prefix_scan, text_or_empty
from patronage.operators.joins import join_sparse_lookup
from patronage.sources.scratch import materialize_as_table
from patronage.sources.storage import list_committed_versions, publish

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_LEDGER_SCHEMA = (
    f"blob binary, scans array<struct<rule_version: string, spans: {_SPANS_TYPE}>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds leftmost, non-overlapping matches of the Java regex ``pattern``.

    The pattern must not match the empty string. The secret is capture group ``group``, which must end at the end of
    the match. Secrets shorter than ``min_length`` are ignored. A span covers only the secret unless ``whole_match``
    is set, in which case it also covers the matched prefix, such as a key name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An id derived from the rule definition, so that any change invalidates stored findings."""
        definition = repr((self.pattern, self.group, self.min_length)) + (
            " whole" if self.whole_match else ""
        )
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: Column) -> Column:
        """Return the span of each secret as zero-based, end-exclusive code point offsets."""

        def span_length(match: Column, secret: Column) -> Column:
            return F.when(
                F.length(secret) >= self.min_length,
                F.length(match if self.whole_match else secret),
            )

        def compute_spans(matches: Column) -> Column:
            # Spark does not return match offsets, so derive them from the cumulative lengths of gaps and matches.
            gaps = F.slice(F.split(text, self.pattern), 1, F.size(matches))
            strides = F.zip_with(
                gaps,
                matches,
                lambda gap, match: (F.length(gap) + F.length(match)).cast("long"),
            )
            values = (
                F.regexp_extract_all(text, F.lit(self.pattern), self.group)
                if self.group
                else matches
            )
            candidate_spans = F.zip_with(
                prefix_scan(strides, lambda a, b: a + b),
                F.zip_with(matches, values, span_length),
                lambda end, length: F.struct(
                    (end - length).alias("start"), end.alias("end")
                ),
            )
            valid_spans = F.filter(
                candidate_spans, lambda span: span["start"].isNotNull()
            )
            return F.when(F.size(matches) > 0, valid_spans).otherwise(
                F.array().cast(_SPANS_TYPE)
            )

        return let(F.regexp_extract_all(text, F.lit(self.pattern), 0), compute_spans)


# Values assigned to credential-like keys, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# The base rules plus PEM private keys, JSON Web Tokens, bearer tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,31}-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
)


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")


class SecretLedger:
    """Scan results stored at ``path``. Each update adds a numbered directory that is only read once committed.

    Null text is treated as empty and has no findings. Long texts are not truncated. Only ``text`` is read, so ids,
    paths and revisions may be null or duplicated. Empty input adds no entries and has no findings.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ) -> None:
        self.spark = spark
        self.path = path
        self.rules = tuple(rules)
        self._versions = F.lit([rule.version for rule in self.rules])

    def entries(self) -> DataFrame:
        """Return one row per ``blob`` and update, with ``scans`` listing each rule version run and its spans."""
        paths = list_committed_versions(self.spark, self.path).values()
        return (
            self.spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)
            if paths
            else self.spark.createDataFrame([], _LEDGER_SCHEMA)
        )

    def _unseen(self, docs: DataFrame) -> DataFrame:
        """Return one row per blob that needs scanning, with its ``text`` and pending rule versions (``due``).

        Only hashes are compared with the ledger. A new blob with no duplicates is then scanned in its input partition.
        """
        blobs = docs.select(_content_hash(), text_or_empty().alias("text"))
        state = blobs.groupBy("blob").count().withColumn("due", self._versions)
        if list_committed_versions(self.spark, self.path):
            seen = (
                self.entries()
                .groupBy("blob")
                .agg(F.flatten(F.collect_list("scans.rule_version")).alias("seen"))
            )
            state = state.join(seen, "blob", "left").withColumn(
                "due", F.coalesce(F.array_except("due", "seen"), "due")
            )
        state = materialize_as_table(state.select("blob", "due", "count"))

        is_pending = F.size("due") > 0
        is_new_unique = (F.size("due") == len(self.rules)) & (F.col("count") == 1)
        n_pending, n_seen_or_duplicated = state.agg(
            F.count_if(is_pending), F.count_if(~is_new_unique)
        ).first()

        def select_blobs(condition: Column) -> DataFrame:
            return join_sparse_lookup(
                blobs, state.filter(condition).drop("count"), ["blob"]
            ).dropDuplicates(["blob"])

        # Join against the smaller lookup: either the pending blobs, or those already seen or duplicated.
        if n_pending <= n_seen_or_duplicated:
            return select_blobs(is_pending)
        new_unique = join_sparse_lookup(
            blobs, state.filter(~is_new_unique).select("blob"), ["blob"], "left_anti"
        )
        return new_unique.withColumn("due", self._versions).unionByName(
            select_blobs(is_pending & ~is_new_unique)
        )

    def update(self, docs: DataFrame) -> None:
        """Scan each blob in ``docs`` with the current rules not yet recorded for it, and append the results."""
        scans = [
            F.when(
                F.array_contains("due", rule.version),
                F.struct(
                    F.lit(rule.version).alias("rule_version"),
                    rule.spans(F.col("text")).alias("spans"),
                ),
            )
            for rule in self.rules
        ]
        publish(
            self._unseen(docs).select(
                "blob", F.array_compact(F.array(*scans)).alias("scans")
            ),
            self.path,
        )

    def _findings_by_blob(self) -> DataFrame:
        scans = self.entries().select("blob", F.inline("scans"))
        current = scans.withColumn(
            "rule", F.array_position(self._versions, F.col("rule_version"))
        ).filter("rule > 0")
        spans = current.select("blob", "rule", F.inline("spans"))
        kinds = F.lit([rule.kind for rule in self.rules])

        def to_finding(span: Column) -> Column:
            kind = F.element_at(kinds, span["rule"].cast("int"))
            return F.struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
        return spans.groupBy("blob").agg(
            F.transform(sorted_spans, to_finding).alias("findings")
        )

    def _rows_with_findings(self, docs: DataFrame) -> DataFrame:
        self.update(docs)
        # The lookup only contains blobs with at least one finding.
        findings = materialize_as_table(self._findings_by_blob())
        rows = docs.select(_content_hash(), F.struct("*").alias("row"))
        joined = join_sparse_lookup(rows, findings, ["blob"], "left", wide=True)
        return joined.select(
            "row",
            F.coalesce("findings", F.array().cast(_FINDINGS_TYPE)).alias("findings"),
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Update the ledger and return every row with ``text`` dropped and ``findings`` added or overwritten.

        Findings are (kind, start, end) structs, sorted by start offset and then by rule order.
        """
        passthrough_cols = fields_except("row", docs.columns, "text", "findings")
        return self._rows_with_findings(docs).select(*passthrough_cols, "findings")

    def redact(
        self,
        docs: DataFrame,
        placeholder: str = "[REDACTED]",
        derived: Mapping[str, Callable[[Column], Column]] | None = None,
    ) -> DataFrame:
        """Update the ledger and return all rows and columns with each secret replaced by ``placeholder``.

        Overlapping findings share one placeholder. For redacted rows, any ``derived`` columns present in the input are
        recomputed from the new text. Other rows, including those with null text, are unchanged.
        """
        transforms = {"text": lambda text: text, **(derived or {})}
        redacted = F.when(
            F.size("findings") > 0,
            _replace_spans(F.col("row.text"), F.col("findings"), placeholder),
        )
        rows = self._rows_with_findings(docs).select("row", redacted.alias("redacted"))

        def build_column(field: StructField) -> Column:
            value = F.col("row")[field.name]
            if field.name in transforms:
                new_value = transforms[field.name](F.col("redacted")).cast(
                    field.dataType
                )
                value = F.when(F.isnotnull("redacted"), new_value).otherwise(value)
            return value.alias(field.name)

        return rows.select(*map(build_column, docs.schema))


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each span in ``text`` with ``placeholder``, merging overlaps. Spans must be sorted by start offset."""
    starts = F.array_prepend(
        prefix_scan(spans["end"], F.greatest), F.lit(0).cast("long")
    )
    ends = F.array_append(spans["start"], F.length(text).cast("long"))
    ranges = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )

    # UTF-32 is fixed-width, so it can be sliced by byte offset. UTF-8 would need a scan from the start for each span.
    def extract(encoded: Column, gap: Column) -> Column:
        chunk = F.substring(
            encoded, (4 * gap["start"] + 1).cast("int"), (4 * gap["length"]).cast("int")
        )
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

    gaps = F.filter(ranges, lambda gap: gap["length"] >= 0)
    return let(
        F.encode(text, "UTF-32"),
        lambda encoded: F.array_join(
            F.transform(gaps, lambda gap: extract(encoded, gap)), placeholder
        ),
    )
