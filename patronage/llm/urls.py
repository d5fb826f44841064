"""URL filtering with explicit rules, falling back to the likelihood ratio of two character-level language models.

One Markov model is trained on the URLs that the rules allow and another on those they block. Both are variable-order:
a context is used only if it is frequent enough, and is interpolated with shorter contexts by Witten-Bell smoothing. A
URL's margin is the difference between its two per-character log likelihoods. Margins are calibrated to probabilities
on a held-out set of rule-labelled URLs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.columns import ascii_lower, let
from patronage.operators.joins import join_skew_aware, join_per_key, join_lookup
from patronage.sources.scratch import materialize_as_table

ALLOW, BLOCK = "allow", "block"
VERDICTS = (ALLOW, BLOCK)

# Control characters that mark the start and end of a URL in the models.
_START, _END = "\x02", "\x03"

# The shortest context backs off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Hyperparameters for the URL classifier.

    ``order`` includes the predicted character. One in ``calibration_one_in`` rule-labelled URLs is held out.
    """

    order: int = 5
    min_context_count: int = 3
    calibration_one_in: int = 5
    block_above: float = 0.5


def _with_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the name and verdict of the longest matching rule. Ties go to the first listed."""
    if unknown := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(f"a verdict is one of {VERDICTS}, not {sorted(unknown)}")
    host, path = (
        F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = urls.withColumns({"host": ascii_lower(host), "path": path})
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("ruled")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, ruled: string>")
    )
    return parsed.withColumn("best", best_match).select(*parsed.columns, "best.*")


def _explode_char_ngrams(order: int) -> Column:
    """Explode ``url`` into character n-grams, with one ``gram`` ending at each character and one at the end marker."""

    def build_ngrams(characters: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(characters) - order)
        return F.transform(
            starts,
            lambda i: F.concat(
                *[F.get(characters, i + offset) for offset in range(order)]
            ),
        )

    padded = F.concat(F.lit(_START * (order - 1)), "url", F.lit(_END))
    return F.explode(let(F.split(padded, ""), build_ngrams)).alias("gram")


def _ngram_log_ratios(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Return each n-gram's occurrence count (``uses``) and the block-to-allow ``log_ratio`` of its last character."""
    train_counts = [
        F.count_if(F.col("trains") & (F.col("ruled") == label)).alias(label)
        for label in VERDICTS
    ]
    grouped = urls.select("ruled", "trains", _explode_char_ngrams(model.order)).groupBy(
        "gram"
    )
    ngrams = materialize_as_table(
        grouped.agg(F.count("*").alias("uses"), *train_counts)
    )

    suffix = F.explode(
        F.array(*[F.right("gram", F.lit(n)) for n in range(1, model.order + 1)])
    ).alias("suffix")
    context = F.expr("left(suffix, length(suffix) - 1)").alias("context")
    suffixes = (
        ngrams.select(suffix, *VERDICTS)
        .groupBy("suffix")
        .agg(*[F.sum(name).alias(name) for name in VERDICTS])
    )
    contexts = suffixes.groupBy(context).agg(
        *[F.sum(label).alias(f"{label}_total") for label in VERDICTS],
        *[F.count_if(F.col(label) > 0).alias(f"{label}_kinds") for label in VERDICTS],
    )
    suffix_stats = materialize_as_table(
        suffixes.select("*", context).join(contexts, "context").drop("context")
    )

    def log_probability(label: str) -> Column:
        def interpolate(backoff: Column, level: Column) -> Column:
            total = level[f"{label}_total"]
            n_distinct = level[f"{label}_kinds"]
            is_frequent = total >= max(model.min_context_count, 1)
            return F.when(
                is_frequent,
                (level[label] + n_distinct * backoff) / (total + n_distinct),
            ).otherwise(backoff)

        return F.log(F.aggregate("levels", F.lit(1 / _ALPHABET_SIZE), interpolate))

    level = F.struct(
        F.length("suffix"), *[name for name in suffix_stats.columns if name != "suffix"]
    )
    return (
        join_lookup(ngrams.select("gram", "uses", suffix), suffix_stats, ["suffix"])
        .groupBy("gram", "uses")
        .agg(F.sort_array(F.collect_list(level)).alias("levels"))
        .select(
            "gram",
            "uses",
            (log_probability(BLOCK) - log_probability(ALLOW)).alias("log_ratio"),
        )
    )


def _block_probability(scored: DataFrame) -> Column:
    """Calibrate the margin using the logistic posterior of two equal-variance Gaussians fitted to held-out URLs.

    The probability is null unless the held-out set contains both classes and blocked URLs have the higher mean margin,
    since there is otherwise no evidence that the models are predictive.
    """
    held_out = scored.filter(F.isnotnull("ruled") & ~F.col("trains")).groupBy("ruled")
    stats = held_out.agg(
        F.count("*").alias("n"),
        F.avg("margin").alias("mean"),
        F.var_pop("margin").alias("spread"),
    )
    class_stats = {row["ruled"]: row for row in stats.collect()}
    if (
        len(class_stats) < len(VERDICTS)
        or class_stats[BLOCK]["mean"] <= class_stats[ALLOW]["mean"]
    ):
        return F.lit(None).cast("double")

    allowed = class_stats[ALLOW]
    blocked = class_stats[BLOCK]
    mean_diff = blocked["mean"] - allowed["mean"]
    # A pseudo-observation halfway between the class means keeps the variance positive for tiny samples.
    sum_squares = (
        sum(row["n"] * row["spread"] for row in class_stats.values())
        + (mean_diff / 2) ** 2
    )
    slope = mean_diff / (sum_squares / (allowed["n"] + blocked["n"] + 1))
    odds_against = (
        allowed["n"]
        / blocked["n"]
        * F.exp(-slope * (F.col("margin") - allowed["mean"] - mean_diff / 2))
    )
    return 1 / (1 + odds_against)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel = UrlModel()
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``margin`` and ``block_probability`` for each row.

    The longest matching rule sets the verdict, with ties going to the first listed. An unmatched URL is blocked if its
    probability exceeds ``block_above``, so it is allowed when there are too few rule-labelled URLs for calibration.

    A null URL is treated as empty, and any URL without ``://`` has an empty host and path. URLs are deduplicated for
    training and scoring and are never truncated; duplicate rows are preserved in the output. ``page_id`` may be null,
    other columns are ignored, and empty input gives empty output.
    """
    page_urls = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    # Use a digest in place of the full URL wherever there is one row per character.
    digest = F.unhex(F.md5("url"))
    is_train = F.pmod(F.xxhash64("url"), F.lit(model.calibration_one_in)) != 0
    distinct_urls = _with_matching_rule(page_urls.select("url").distinct(), rules)
    urls = distinct_urls.select(
        "url", digest.alias("digest"), "ruled", is_train.alias("trains")
    )
    # URLs are small but explode to one row per character, so Spark must not coalesce their partitions by size.
    n_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = materialize_as_table(urls.repartition(n_partitions, "digest"))

    url_cols = ["digest", "ruled", "trains"]
    ngrams = join_per_key(
        urls.select(*url_cols, _explode_char_ngrams(model.order)),
        _ngram_log_ratios(urls, model),
        "gram",
        "uses",
    )
    scored = materialize_as_table(
        ngrams.groupBy(*url_cols).agg(F.avg("log_ratio").alias("margin"))
    )
    probability = _block_probability(scored)
    verdict = F.coalesce(
        "ruled", F.when(probability > model.block_above, BLOCK).otherwise(ALLOW)
    )
    joined = join_skew_aware(
        page_urls.withColumn("digest", digest),
        scored.select("digest", "margin"),
        ["digest"],
    )
    return _with_matching_rule(joined, rules).select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "margin",
        probability.alias("block_probability"),
    )
