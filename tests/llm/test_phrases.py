import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronage.llm import exchange, phrases, queries
from patronage.llm.phrases import (
    MiningConfig,
    top_per_language,
    score_collocations,
    mine_frequent_phrases,
)
from patronage.llm.vocabulary import EncodedCorpus
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)

LANGS = [None, "und", "", "x\ny"]


def generate_phrase_text(seed):
    rng = random.Random(seed)
    fragments = [
        "a",
        "b",
        "É",
        "é",
        "New York",
        "new\tyork  city",
        "😀 ～",
        "x y z",
        "la la la",
        f"rare{seed}",
    ]
    return "".join(
        rng.choice(fragments) + rng.choice("     .,;:!?\n\r\x0b\x0c  \t     ")
        for _ in range(40)
    )


def make_corpus_df(spark, rows):
    return make_documents_df(spark, rows).withColumn(
        "lang", F.get(F.lit(LANGS), F.pmod("doc_id", F.lit(4)).cast("int"))
    )


def reference_counts(rows, config):
    counts = Counter()
    for doc_id, text in rows:
        lang = LANGS[doc_id % 4 or 1] if doc_id is not None else "und"
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            for n in range(1, config.max_words + 1):
                counts.update(
                    (lang, tuple(words[i : i + n])) for i in range(len(words) - n + 1)
                )
    return {
        key: count
        for key, count in counts.items()
        if count >= config.min_count or not key[1]
    }


def reference_collocations(counts):
    def strictly_contains(phrase, words):
        return len(phrase) > len(words) and any(
            phrase[i : i + len(words)] == words for i in range(len(phrase))
        )

    for (lang, words), count in counts.items():
        candidates = (
            other
            for (other_lang, other), other_count in counts.items()
            if other_lang == lang and 100 * other_count >= 80 * count
        )
        if len(words) > 1 and not any(
            strictly_contains(other, words) for other in candidates
        ):
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            yield lang, " ".join(words), count, left, right, counts[
                lang, ()
            ], 2_000_000 * count // (left + right)


def counts_to_rows(counts):
    return sort_rows(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts.items()
    )


def collect_collocations(phrases_df):
    return collect_sorted_rows(
        score_collocations(phrases_df),
        "lang",
        "phrase",
        "count",
        "left",
        "right",
        "lang_words",
        "score",
    )


def test_counts_match_reference_with_skewed_bigrams_many_shards_and_multistage_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(exchange, "FAN_OUT", 6)
    instances, families_cls = [], phrases._Families
    monkeypatch.setattr(
        phrases,
        "_Families",
        lambda *args: instances.append(families_cls(*args)) or instances[0],
    )
    rows = [(i, generate_phrase_text(i)) for i in range(60)]
    rows += [
        (4 * i, f"of the w{i % 70} v{i % 3}. " * 5 + f"in it w{i % 90}. " * 2)
        for i in range(600)
    ]
    config = MiningConfig(
        min_count=5, max_words=5, shards=2, shard_windows=500, portion_bytes=6000
    )
    assert collect_sorted_rows(
        mine_frequent_phrases(make_corpus_df(spark, rows), config)
    ) == counts_to_rows(reference_counts(rows, config))
    sizes = {
        len(instances[0].family_of(shard)) for shard in range(instances[0].n_shards)
    }
    assert {2, 3} < sizes and max(sizes) >= config.min_count


def test_mines_shards_at_lower_support_and_counts_candidates_globally(spark):
    def make_shard_text(**bigram_counts):
        text = "".join(
            f"{first} {second}. " * n for (first, second), n in bigram_counts.items()
        )
        return text + "z z. " * (40 - sum(bigram_counts.values())) + "a. b. c. d. " * 10

    text = (
        make_shard_text(ab=10, ac=9, ad=10)
        + make_shard_text(ab=10, ac=9, ad=1)
        + make_shard_text(ab=10, ac=9, ad=2)
    )
    encoded_corpus = EncodedCorpus(make_corpus_df(spark, [(1, text)]), 30, 1 << 20)
    word_by_id = dict(encoded_corpus.words.select("number", "word").collect())
    candidates = phrases._count_candidates(encoded_corpus, MiningConfig()).collect()
    assert {
        "".join(map(word_by_id.get, row.numbers)): row["count"] for row in candidates
    } == {"ab": 30, "ad": 13, "zz": 50}


def test_large_counts_stay_exact_and_ties_break_by_first_split_and_byte_order(spark):
    large_count = 2**61 - 1
    counts = {
        "": 4 * large_count,
        "a": large_count + 9,
        "b": 3 * large_count,
        "c": large_count + 8,
        "a b": large_count,
        "b c": large_count,
        "a b c": large_count // 2,
    }
    counts |= {"～": 50, "😀": 50, "z": 50, "～ z": 40, "😀 z": 40, "z z": 40}
    counts = {("en", tuple(phrase.split())): count for phrase, count in counts.items()}
    phrases_df = spark.createDataFrame(
        counts_to_rows(counts), "lang string, phrase string, n_words int, count long"
    )
    assert collect_collocations(phrases_df) == sort_rows(reference_collocations(counts))
    assert collect_sorted_rows(
        top_per_language(score_collocations(phrases_df), 2), "rank", "phrase"
    ) == [(1, "z z"), (2, "～ z")]


def test_query_matches_sql(spark, large_dir):
    actual = collect_sorted_rows(queries.phrase_collocations(spark, large_dir))
    assert len(actual) > 500 and actual == fetch_sql_rows(
        queries.PHRASE_COLLOCATIONS_SQL, large_dir
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "..."), (3, "too few")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert top_per_language(
        score_collocations(mine_frequent_phrases(make_corpus_df(spark, rows))), 5
    ).isEmpty()
