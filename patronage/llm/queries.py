"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import (
    decontamination,
    language_model,
    lines,
    packing,
    phrases,
    quality,
    secrets,
    sharding,
    simhash,
    toxicity,
    urls,
    whitening,
)
from patronage.llm.columns import is_held_out, text_or_empty
from patronage.llm.token_counts import apply_edits, index_tokens
from patronage.llm.tokenizing import tokenizer_file
from patronage.sources.scratch import materialize_as_table, new_run_dir

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)

SHARDS = 8
TOXICITY_HOLD_OUT_ONE_IN = 5
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
COLLOCATIONS_PER_LANGUAGE = 2000
WHITENED_COMPONENTS = 4


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bits and results under the minimal and standard policies."""
    ledger = materialize_as_table(quality.build_ledger(read_corpus(spark, data_dir)))
    return quality.apply_policy(ledger, quality.STANDARD).select(
        "doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        (~quality.MINIMAL.keeps()).alias("base_failed"),
        *["kept", "failure_bits", "policy", "rejected_by"],
    )


_METRICS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT row_no, unnest(range(1, len(words) - 3)) AS start,
           unnest([words[i : i + 4] FOR i IN range(1, len(words) - 3)]) AS five
    FROM texts),
repeats AS (
    SELECT row_no, count(DISTINCT word) AS n
    FROM (SELECT row_no, unnest(range(start, start + 5)) AS word
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1))
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, length(body) AS n_chars, len(lines) AS n_lines,
       coalesce(length(array_to_string(lines, '')) - length(array_to_string(list_distinct(lines), '')), 0)
           AS dup_line_chars,
       len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters, len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
FROM texts LEFT JOIN repeats USING (row_no)"""

QUALITY_RULES_SQL = f"""
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT ({" OR ".join(rule.fails for rule in quality.STANDARD.rules)}) AS kept,
       ({" + ".join(f"if({rule.fails}, {rule.mask}, 0)" for rule in quality.RULES)})::BIGINT AS failure_bits,
       '{quality.STANDARD.version}' AS policy,
       concat_ws(',', {", ".join(f"if({rule.fails}, '{rule.name}', NULL)" for rule in quality.STANDARD.rules)})
           AS rejected_by
FROM ({_METRICS_SQL})"""


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words each quality policy would recover by dropping each of its rules."""
    return quality.compute_ablations(quality.build_ledger(read_corpus(spark, data_dir)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on the labels outside the 20% holdout set."""
    docs = read_corpus(spark, data_dir)
    held_out = is_held_out(TOXICITY_HOLD_OUT_ONE_IN)
    model = toxicity.train_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "worst_window"
    )


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to the character models."""
    return urls.classify_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk with a checksum of its token ids and its position in a 4096-token sequence."""
    chunks = packing.split_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return packing.assign_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sequence packing plan for all documents."""
    return packing_plan(read_corpus(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-matching item."""
    return decontamination.flag_contaminated(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its token count and a segment tree for updating the count after edits."""
    return index_tokens(
        read_corpus(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER)
    )


def token_counts_across_edits(
    spark: SparkSession, data_dir: str, edits: DataFrame
) -> DataFrame:
    """Materialize the token index, apply ``edits``, and report old and new token counts and characters re-encoded."""
    index = materialize_as_table(token_index(spark, data_dir))
    return apply_edits(index, edits, tokenizer_file(COUNTING_TOKENIZER)).selectExpr(
        "doc_id",
        "tokens_before AS n_tokens",
        "n_tokens AS n_tokens_edited",
        "bigint(length(text)) AS n_chars_edited",
        "chars_encoded_again",
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, balanced by row count and stratified by source."""
    text = text_or_empty().cast("binary")
    doc_metadata = read_corpus(spark, data_dir).select(
        "doc_id",
        "source",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return sharding.assign_shards(doc_metadata, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the corpus."""
    return language_model.score_documents(read_corpus(spark, data_dir))


def secret_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document with a new ledger, returning all spans plus counts and a digest for the three base rules.

    Base rule spans cover the whole match, so an assignment's span starts at the key name.
    """
    rules = [
        replace(rule, whole_match=rule in secrets.BASE_RULES) for rule in secrets.RULES
    ]
    ledger = secrets.SecretLedger(spark, new_run_dir(spark, "secret-ledger"), rules)
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return ledger.scan(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2000 highest-scoring collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the two parts of its lowest-scoring split, and ``n``
    is the language's total word count.
    """
    scored = phrases.score_collocations(
        phrases.mine_frequent_phrases(read_corpus(spark, data_dir))
    )
    return phrases.top_per_language(scored, COLLOCATIONS_PER_LANGUAGE).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left AS l",
        "right AS r",
        "lang_words AS n",
        "score",
    )


PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                        'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[i : i + more] FOR i IN range(1, len(words) - more + 1)]) AS words
          FROM (SELECT *, unnest(range(4)) AS more FROM pieces))
    GROUP BY ALL HAVING f >= 30),
inside AS (
    SELECT lang, part AS words, max(f) AS longer
    FROM (SELECT lang, f, unnest([words[i : i + more] FOR i IN range(1, len(words) - more + 1)]) AS part
          FROM (SELECT *, unnest(range(1, len(words) - 1)) AS more FROM counts))
    GROUP BY ALL),
weakest AS (
    SELECT c.lang, c.words, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, rest.f AS r,
           (2000000 * c.f::HUGEINT // (head.f + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest LEFT JOIN inside USING (lang, words)
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE 100 * coalesce(longer, 0) < 80 * a QUALIFY rank <= 2000"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared with a lower-id document, returning total and dropped line counts and a digest of the rest."""
    deduplicated = lines.drop_shared_lines(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM split),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's whitened coordinates on four principal components, with fit statistics."""
    vectors = whitening.quantize_embeddings(read_corpus(spark, data_dir, "embeddings"))
    model = whitening.fit_whitening(vectors, WHITENED_COMPONENTS)
    whitened = model.apply(vectors).withColumn(
        "deviation", model.mean.scaled_squared_distance(F.col("vector"))
    )
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.mean.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained), "pos").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
