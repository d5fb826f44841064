"""Document quality rules, with results stored in a ledger of failure bitmasks.

Each text is read once: :func:`build_ledger` computes its metrics and sets a bit for every failed rule. A policy is a
mask over those bits, so switching policies, comparing them, or measuring a rule's impact only requires the ledger.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.columns import WORD_PATTERN, let, text_or_empty, words

WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRule:
    """A quality check whose failure condition, ``fails``, is a SQL predicate over the metrics.

    Persisted ledgers depend on ``bit``, so assign a new bit whenever a rule changes.
    """

    bit: int
    name: str
    fails: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must all pass to be kept."""

    version: str
    rules: tuple[QualityRule, ...]

    @property
    def mask(self) -> int:
        return sum({rule.mask for rule in self.rules})

    def failures(self) -> Column:
        return F.col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.failures() == 0


RULES = (
    QualityRule(0, "too_short", "n_words < 10"),
    QualityRule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 20 * n_words"),
    QualityRule(3, "repeated_lines", "100 * dup_line_chars > 20 * n_chars"),
    QualityRule(
        4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"
    ),
    QualityRule(5, "shouting", "100 * n_capitals > 60 * n_letters"),
    QualityRule(6, "few_letters", "100 * n_letters < 50 * word_chars"),
    QualityRule(7, "short", "n_words < 50"),
    QualityRule(8, "list_like", "n_words < 3 * n_lines"),
)

MINIMAL = QualityPolicy("minimal-1", RULES[:2])
STANDARD = QualityPolicy("standard-1", RULES[:7])
STRICT = QualityPolicy("strict-1", RULES)
POLICIES = (MINIMAL, STANDARD, STRICT)


def _filter_to_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. The key must be a prefix of the entries' sort order."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), find_duplicates)


def _n_repeat_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by exact text."""

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(tokens, start + offset) for offset in range(WINDOW_WORDS)]

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, n: total + n)

    def count_repeated_words(hashes: Column) -> Column:
        # Pack 32 hash bits and the position into one long, since longs sort much faster than structs.
        packed = F.transform(
            hashes, lambda digest, start: F.shiftleft(digest, 32) + start
        )
        candidates = _filter_to_duplicates(
            packed, lambda entry: F.shiftright(entry, 32)
        )
        duplicates = _filter_to_duplicates(
            F.transform(candidates, resolve_ngram), lambda entry: entry["text"]
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(duplicates["start"]), count_covered)
        )

    starts = F.sequence(F.lit(0), F.size(tokens) - WINDOW_WORDS)
    ngram_hashes = F.transform(starts, lambda start: F.xxhash64(*ngram_at(start)))
    return F.when(F.size(tokens) <= WINDOW_WORDS, 0).otherwise(
        let(ngram_hashes, count_repeated_words)
    )


def _quality_metrics(text: Column) -> Column:
    def compute(parts: Column) -> Column:
        tokens = parts["tokens"]
        lines = parts["lines"]
        stripped = parts["marked"]
        distinct_lines = F.array_distinct(lines)
        word_chars = F.length(F.array_join(tokens, ""))
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": word_chars,
            "n_symbols": F.regexp_count(stripped, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(distinct_lines),
            "n_repeat_words": _n_repeat_words(tokens),
            "n_chars": F.length(text),
            "n_lines": F.size(lines),
            "dup_line_chars": F.length(F.array_join(lines, ""))
            - F.length(F.array_join(distinct_lines, "")),
            "n_letters": word_chars
            - F.regexp_count(stripped, F.lit(r"[^\p{L}\p{M}\s]")),
            "n_capitals": F.regexp_count(stripped, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *[metric.cast("long").alias(name) for name, metric in metrics.items()]
        )

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    # The regex counts never match lowercase ASCII letters or spaces, so strip them first.
    stripped = F.regexp_replace(text, "[a-z ]+", "")
    return let(
        F.struct(
            words(text).alias("tokens"),
            nonblank_lines.alias("lines"),
            stripped.alias("marked"),
        ),
        compute,
    )


def _evaluate_rules(
    docs: DataFrame, passthrough_col: Column, rules: Sequence[QualityRule]
) -> DataFrame:
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError(f"each rule needs a bit of its own from 0 to 62, not {bits}")
    # Use a generator so the metrics are evaluated once; Spark would copy a plain column expression into later filters.
    metrics = docs.select(
        passthrough_col, F.inline(F.array(_quality_metrics(text_or_empty())))
    )
    failure_masks = [
        F.when(F.expr(rule.fails), rule.mask).otherwise(0) for rule in rules
    ]
    return metrics.select(
        "*",
        reduce(
            lambda mask, bit: mask.bitwiseOR(bit), failure_masks, F.lit(0).cast("long")
        ).alias("failure_bits"),
        F.lit(sum(rule.mask for rule in rules)).cast("long").alias("evaluated_bits"),
    )


def build_ledger(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, ``failure_bits`` and ``evaluated_bits`` (the rules that ran).

    Words are split on ASCII whitespace, blank lines are ignored, and characters are counted as code points.
    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any
    5-gram that occurs more than once in the text.

    Null text is treated as empty: all metrics are 0 and it fails as too short. Long texts are not truncated. Rows are
    processed independently, without a shuffle. Null ids and duplicates are preserved; empty input gives empty output.
    """
    return _evaluate_rules(docs, F.col("doc_id"), rules)


def _require_evaluated_rules(
    ledger: DataFrame, policies: Sequence[QualityPolicy]
) -> DataFrame:
    """Add a lazy check that raises if a policy needs an unevaluated rule, whose unset bit would look like a pass."""
    required_mask = reduce(int.__or__, [policy.mask for policy in policies], 0)
    is_complete = F.col("evaluated_bits").bitwiseAND(required_mask) == required_mask
    error = F.raise_error(
        F.lit("the ledger was built without a rule that the policy needs")
    )
    return ledger.withColumn(
        "failure_bits", F.when(is_complete, F.col("failure_bits")).otherwise(error)
    )


def apply_policy(ledger: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and ``rejected_by``, a comma-separated list of failed rules."""
    failed_rules = [
        F.when(F.col("failure_bits").bitwiseAND(rule.mask) != 0, rule.name)
        for rule in policy.rules
    ]
    return _require_evaluated_rules(ledger, [policy]).withColumns(
        {
            "kept": policy.keeps(),
            "policy": F.lit(policy.version),
            "rejected_by": F.concat_ws(",", *failed_rules),
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Count kept and failing documents per policy and rule, and the documents and words recovered without the rule.

    The ledger is pre-aggregated to one row per failure bitmask. An empty ledger gives an empty result.
    """
    failure_counts = (
        _require_evaluated_rules(ledger, policies)
        .groupBy("failure_bits")
        .agg(F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule.name).alias("rule"),
            policy.keeps().alias("is_kept"),
            (policy.failures().bitwiseAND(rule.mask) != 0).alias("fails"),
            (policy.failures() == rule.mask).alias("fails_only_this"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    return (
        failure_counts.select("n_docs", "n_words", F.inline(F.array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            F.expr("sum(if(is_kept, n_docs, 0)) AS docs_kept"),
            F.expr("sum(if(fails, n_docs, 0)) AS docs_failing"),
            F.expr("sum(if(fails_only_this, n_docs, 0)) AS docs_regained"),
            F.expr("sum(if(fails_only_this, n_words, 0)) AS words_regained"),
        )
    )


def filter_by_policy(docs: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Return the rows that pass the policy, with all columns. Rows are evaluated independently, not deduplicated."""
    return (
        apply_policy(
            _evaluate_rules(docs, F.struct("*").alias("row"), policy.rules), policy
        )
        .filter("kept")
        .select("row.*")
    )
