import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from patronage.llm import latent, matching, queries
from patronage.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_matches,
    flag_contaminated,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

BENCHMARK_ITEMS = [
    (i, generate_text(5000 + i, n_words), f"answer {i} follows")
    for i, n_words in enumerate([8, 15, 20, 40, 59, 200] * 8)
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    edge_cases = [
        (None, None, None),
        (90, "", "x"),
        (91, "the of", None),
        BENCHMARK_ITEMS[3],
    ]
    return spark.createDataFrame(
        [*items, *edge_cases] if items else [],
        "item_id long, text string, answer string",
    )


def make_contaminated_text(seed, passage):
    return f"{generate_text(seed, seed % 90)} {passage} {generate_text(-seed - 1, seed % 50)}"


def perturb_words(text, interval):
    return " ".join(
        f"other{i}" if i % interval == 1 else word
        for i, word in enumerate(text.split())
    )


def common_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for word_a in a:
        prev_row, row = row, [0]
        for j, word_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if word_a == word_b else max(row[j], prev_row[j + 1])
            )
    return row[-1]


def test_loose_paraphrase_matches_only_with_answer(spark):
    _, question, answer = BENCHMARK_ITEMS[3]
    rows = [
        (1, make_contaminated_text(1, perturb_words(question, 3))),
        (2, make_contaminated_text(2, f"{perturb_words(question, 3)}? {answer}.")),
        (3, answer),
    ]
    docs = make_documents_df(spark, rows + EDGE_CASE_DOCS)
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark), answer="answer")
    assert collect_sorted_rows(clean_docs) == [
        row for row in collect_sorted_rows(docs) if row[0] != 2
    ]


def test_partial_match_accepted_for_fallback_answer_but_not_explicit_answer(spark):
    items = [item for item in BENCHMARK_ITEMS if len(item[1].split()) > 8]
    rows = [
        (i, make_contaminated_text(i, perturb_words(text, 3))) for i, text, _ in items
    ]
    expected = [(i, i) for i, _ in rows] + [
        (100, None),
        (101, None),
        (102, 3),
        (103, None),
    ]
    _, question, answer = BENCHMARK_ITEMS[3]
    words = perturb_words(question, 3).split()
    truncated = " ".join(words[:-4])
    rows += [(100, truncated), (101, f"{truncated} {perturb_words(answer, 3)}")]
    # With one filler word per gap, just half of the item matches within a window of 1.5 times its length.
    rows += [
        (102, " ".join(f"{word} gap{i}" for i, word in enumerate(words))),
        (103, " of the ".join(words)),
    ]
    docs = make_documents_df(spark, rows)
    assert collect_sorted_rows(
        flag_contaminated(docs, make_benchmark_df(spark)), "doc_id", "item_id"
    ) == sort_rows(expected)
    assert (
        flag_contaminated(docs, make_benchmark_df(spark), answer="answer")
        .filter("contaminated")
        .isEmpty()
    )


def test_contiguous_excerpt_matches_regardless_of_overlap_ratio(spark):
    rng, rows = random.Random(0), []
    for item_id, text, _ in BENCHMARK_ITEMS:
        for n_words in (12, 13, 20, 28) if len(words := text.split()) >= 59 else ():
            for _ in range(4):
                start = rng.randrange(len(words) - n_words)
                rows.append(
                    (
                        n_words,
                        item_id,
                        f"quote {' '.join(words[start : start + n_words])} unquote",
                    )
                )
    docs = make_documents_df(
        spark,
        [
            (i, make_contaminated_text(i, excerpt))
            for i, (_, _, excerpt) in enumerate(rows)
        ],
    )
    flagged = (
        flag_contaminated(docs, make_benchmark_df(spark))
        .filter("contaminated")
        .collect()
    )
    assert all(row.item_id == rows[row.doc_id][1] for row in flagged)
    match_counts = Counter(rows[row.doc_id][0] for row in flagged)
    assert (
        match_counts[12] == 0
        and match_counts[13] == match_counts[20] == match_counts[28] == 64
    )


def test_excerpts_and_full_items_match_regardless_of_surrounding_text(spark):
    # The spam surrounding the quotes is synthetic test data.
    rows = []
    for item_id, text, _ in BENCHMARK_ITEMS[:12]:
        words = text.split()
        for quote in [
            text,
            *(" ".join(words[start : start + 13]) for start in range(len(words) - 12)),
        ]:
            seed = len(rows)
            spam = f" spam{seed} " * (20 + seed % 16)
            rows += [
                (item_id, doc)
                for doc in (
                    make_contaminated_text(seed, quote),
                    spam + quote + spam,
                    spam + quote,
                )
            ]
    words = BENCHMARK_ITEMS[4][1].split()
    rows += [(None, " ".join(words[:12])), (None, " ".join(words[12:24]))]
    flagged = flag_contaminated(
        make_documents_df(spark, enumerate(doc for _, doc in rows)),
        make_benchmark_df(spark),
    )
    assert collect_sorted_rows(flagged, "doc_id", "item_id") == sort_rows(
        enumerate(item_id for item_id, _ in rows)
    )


def test_matches_excerpt_of_very_long_item(spark):
    items = [(1, generate_text(7000, 30_000), None), (2, "same " * 100_000, None)]
    rows = [
        (1, make_contaminated_text(1, " ".join(items[0][1].split()[9000:9600]))),
        (2, items[1][1]),
        (3, generate_text(3, 5000)),
    ]
    flagged = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    excerpt_row, copy_row, clean_row = collect_sorted_rows(
        flagged, "doc_id", "item_id", "evidence", "overlap"
    )
    assert (copy_row, clean_row) == ((2, 2, "copy", 1), (3, None, None, 0))
    assert excerpt_row == (1, 1, "excerpt", pytest.approx(600 / 30_000, abs=1e-4))


def test_matches_excerpt_at_any_offset_in_long_item(spark):
    items, rows = [], []
    for item_id, separator in enumerate([" ", " - ", " — "]):
        words = generate_text(7100 + item_id, 700).split()
        items.append((item_id, separator.join(words), None))
        for start in [*range(243, 257), *range(499, 513)]:
            rows += [
                (item_id, " ".join(words[start : start + 13])),
                (None, " ".join(words[start : start + 12])),
            ]
    flagged = flag_contaminated(
        make_documents_df(spark, enumerate(doc for _, doc in rows)),
        make_benchmark_df(spark, items),
    )
    assert collect_sorted_rows(flagged, "doc_id", "item_id") == sort_rows(
        enumerate(item_id for item_id, _ in rows)
    )


def test_short_items_and_scripts_without_spaces(spark):
    chinese = "一列火车以每小时六十公里的速度从甲地开往乙地，两地相距二百四十公里，请问这列火车需要几个小时才能到达？"
    thai = "รถไฟขบวนหนึ่งแล่นจากเมืองแรกไปยังเมืองที่สองด้วยความเร็วหกสิบกิโลเมตรต่อชั่วโมง"
    thai += "จะต้องใช้เวลาเดินทางทั้งหมดกี่ชั่วโมง"
    items = [
        (1, "Who painted Guernica first?", None),
        (2, chinese, None),
        (3, thai, None),
        (4, "Paris", None),
    ]
    expected_by_text = {
        "Who painted Guernica first?": (1, "copy", None),
        "Today we ask: WHO painted 'Guernica' first, and why did anyone paint it again?": (
            1,
            "copy",
            None,
        ),
        "Who painted it first? Guernica.": (None, None, None),
        chinese: (2, "copy", None),
        f"今天的作业如下{chinese.replace('，', ', ')}答完请交给老师": (2, "copy", None),
        f"他说{chinese[5:19]}然后就走了": (2, "excerpt", None),
        "今天天气很好，我们坐火车从北京去上海，一共用了五个小时。": (None, None, None),
        f"คำถามวันนี้{thai}ครับ": (3, "copy", None),
        "วันนี้อากาศดีมากเราจึงนั่งรถไฟไปยังเมืองที่สองและใช้เวลาเดินทางทั้งหมดห้าชั่วโมง": (
            None,
            None,
            None,
        ),
        "paris!": (4, "copy", None),
        "We went to Paris in the spring.": (None, None, 4),
    }
    docs = make_documents_df(spark, enumerate(expected_by_text))
    flagged = flag_contaminated(docs, make_benchmark_df(spark, items)).orderBy("doc_id")
    assert flagged.select("item_id", "evidence", "weak_item_id").collect() == list(
        expected_by_text.values()
    )


def test_lcs_length_matches_reference_across_bands(monkeypatch):
    monkeypatch.setattr(matching, "BAND_WORDS", 7)
    rng = random.Random(0)
    for _ in range(300):
        a, b = (
            rng.choices(range(rng.randint(1, 9)), k=rng.randrange(40)) for _ in range(2)
        )
        assert matching.lcs_length(a, b) == common_subsequence(a, b)


def reference_match(item, words):
    """Apply the full matching rule to an entire short document, for an item of at least 13 words with no answer."""

    def ngrams(tokens, n):
        return {
            tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)
        }

    def matches_with_partial_answer(window):
        has_answer = (
            window[-1] in item[-4:] and common_subsequence(item[-4:], window[-8:]) >= 2
        )
        return has_answer and 2 * common_subsequence(item, window) >= len(item)

    overlap = common_subsequence(item, words) / len(item)
    windows = (
        words[max(end - 3 * len(item) // 2, 0) : end]
        for end in range(1, len(words) + 1)
    )
    is_paraphrase = overlap >= 0.5 and (
        tuple(item[-4:]) in ngrams(words, 4)
        or any(map(matches_with_partial_answer, windows))
    )
    return (
        overlap >= 0.75 or is_paraphrase or bool(ngrams(item, 13) & ngrams(words, 13))
    )


def test_recall_against_reference_on_large_benchmark_across_block_sizes(
    spark, large_dir
):
    rng = random.Random(0)
    docs = (
        queries.read_corpus(spark, large_dir)
        .select("text")
        .toArrow()["text"]
        .to_pylist()
    )
    words = [
        word
        for text in docs[:3000]
        for word in re.findall(r"[^\W_]+", text.lower().replace("ß", "ss"))
    ]
    spans = {
        tuple(words[start : start + rng.randint(15, 60)])
        for start in range(0, len(words) - 60, 60)
    }
    items = sorted(item for item in spans if len(set(item)) > 0.7 * len(item))
    assert sum(len(" ".join(item)) for item in items) > 3_000_000

    def make_contaminated_words(item, interval):
        perturbed = [
            rng.choice(words) if i % interval == 1 else word
            for i, word in enumerate(item)
        ]
        return [
            *rng.choices(words, k=rng.randrange(40)),
            *perturbed,
            *rng.choices(words, k=rng.randrange(40)),
        ]

    texts = [
        make_contaminated_words(item, 2 + i % 2)
        for i, item in enumerate(rng.sample(items, 120))
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, (text, doc_vocab) in enumerate(zip(texts, map(set, texts)))
        for item_id, item in enumerate(items)
        if sum(map(doc_vocab.__contains__, item)) >= min(len(item) / 2, 13)
        and reference_match(item, text)
    }
    benchmark = spark.createDataFrame(
        pa.table({"item_id": range(len(items)), "text": list(map(" ".join, items))})
    )
    corpus = make_documents_df(
        spark, [*enumerate(map(" ".join, texts)), *enumerate(docs[3000:3300], 1000)]
    )
    default_matches, small_block_matches = (
        collect_sorted_rows(find_matches(corpus, benchmark, config))
        for config in (SearchConfig(), SearchConfig(block_bytes=2 << 20))
    )
    actual = {
        (key.id, item_id) for key, item_id, *_ in default_matches if key.id < 1000
    }
    assert (
        default_matches == small_block_matches
        and actual <= expected
        and len(expected) > 100
        and len(actual) >= 0.9 * len(expected)
    )


def test_detects_paraphrase_sharing_only_stop_words(spark):
    stop_words = "the of and in of the in and the in".split()
    item = [*(f"rare{i}" for i in range(10)), *stop_words]
    paraphrase = [*(f"other{i}" for i in range(10)), *stop_words]
    texts = [
        paraphrase,
        *(generate_text(i, 25).split() for i in range(20)),
        item[9::-1],
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    clean_docs = drop_contaminated(
        docs,
        make_benchmark_df(spark, [(1, " ".join(item), None)]).filter("item_id = 1"),
    )
    assert reference_match(item, paraphrase)
    assert collect_sorted_rows(clean_docs, "doc_id") == sort_rows(
        (i,) for i, text in enumerate(texts) if not reference_match(item, text)
    )


@pytest.mark.parametrize("answer", [None, "answer"])
def test_find_matches_equals_exhaustive_region_search(spark, answer):
    rng = random.Random(0)
    config = SearchConfig(rank=4)

    def sample_words(n_words):
        return rng.choices(
            range(300), [1 / (1 + rank) for rank in range(300)], k=n_words
        )

    def to_text(word_ids):
        return " ".join(f"w{word_id}" for word_id in word_ids)

    items = [
        (sample_words(n_words), sample_words(2))
        for n_words in [13, 14, 20, 33, 63, 64, 65, 140] * 2
    ]
    texts = [sample_words(200) for _ in range(10)]
    for item, answer_words in items * 5:
        unchanged_positions = rng.sample(
            range(len(item)), round(len(item) * rng.choice([0.5, 0.55, 0.75]))
        )
        perturbed = [
            word if pos in unchanged_positions else 1000 + pos
            for pos, word in enumerate(item)
        ]
        texts.append(
            sample_words(rng.choice([0, 5, 70]))
            + perturbed
            + answer_words * rng.randrange(2)
            + sample_words(rng.choice([0, 50]))
        )

    expected = []
    for (doc_id, text), (item_id, (item, answer_words)) in product(
        enumerate(texts), enumerate(items)
    ):
        answer_words, excerpts = answer_words if answer else [], [
            item[start : start + 13] for start in range(len(item) - 12)
        ]
        candidates = [(pos, False) for pos in range(0, len(text), latent.STRIDE)]
        candidates += [
            (pos, True) for pos in range(len(text)) if text[pos : pos + 13] in excerpts
        ]
        regions = {
            (config.region(pos, len(item), len(answer_words)), is_quoted)
            for pos, is_quoted in candidates
        }
        matches = [
            config.check(item, answer_words, text[slice(*bounds)], is_quoted)
            for bounds, is_quoted in regions
        ]
        if any(matches):
            expected.append((doc_id, item_id, *max(filter(None, matches))))

    benchmark = make_benchmark_df(
        spark, [(100 + i, *map(to_text, item)) for i, item in enumerate(items)]
    ).filter("item_id >= 100")
    matches = find_matches(
        make_documents_df(spark, enumerate(map(to_text, texts))),
        benchmark,
        config,
        answer,
    )
    matches = matches.selectExpr(
        "row_key.id", "item_id - 100", "overlap", "has_answer", "evidence"
    )
    assert len(expected) > 40 and collect_sorted_rows(matches) == sort_rows(expected)


def test_latent_search_recall_against_exact_cosine_similarity(spark):
    texts = [
        make_contaminated_text(i, perturb_words(BENCHMARK_ITEMS[i % 48][1], 2 + i % 5))
        for i in range(150)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    idf, n_strides = latent.compute_idf(docs)
    items = latent.Passages.of(pa.array([text for _, text, _ in BENCHMARK_ITEMS]))
    corpus = latent.Passages.of(pa.array(texts))
    train_df = (
        make_benchmark_df(spark)
        .filter("item_id < 90")
        .selectExpr("text", "1D AS weight")
    )
    train_df = train_df.union(docs.selectExpr("text", "0.1D"))
    space = latent.LatentSpace(
        np.unique(items.strides), idf, n_strides, train_df, rank=64, passes=2
    )
    actual = set(latent.LatentIndex(items, space).search(corpus, 0.3))

    def build_unit_tfidf_vectors(passages):
        terms = np.union1d(items.strides, corpus.strides)
        counts = [
            Counter(row)
            for row in passages.terms(np.flatnonzero(passages.is_passage)).tolist()
        ]
        vectors = np.zeros((len(counts), len(terms)))
        for vector, term_counts in zip(vectors, counts):
            vector[np.searchsorted(terms, list(term_counts))] = list(
                term_counts.values()
            )
        return (
            vectors
            * idf[terms]
            / np.linalg.norm(vectors * idf[terms], axis=1, keepdims=True)
        )

    passage_idx, item_idx = np.nonzero(
        build_unit_tfidf_vectors(corpus) @ build_unit_tfidf_vectors(items).T >= 0.3
    )
    expected = set(
        zip(
            np.flatnonzero(corpus.is_passage)[passage_idx].tolist(),
            items.text[items.is_passage][item_idx].tolist(),
        )
    )
    assert len(expected) > 300 and len(actual & expected) / len(expected) >= 0.9


def test_latent_space_is_fitted_on_large_corpus_without_sampling(spark, monkeypatch):
    row_counts = []
    original_gram_times = latent.LatentSpace._gram_times
    monkeypatch.setattr(
        latent.LatentSpace,
        "_gram_times",
        lambda *args: row_counts.append(args[1].count()) or original_gram_times(*args),
    )
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "concat('the note ', id) AS text"
    )
    assert find_matches(docs, make_benchmark_df(spark).filter("item_id < 3")).isEmpty()
    assert row_counts == [60_000 + 3] * SearchConfig().svd_passes


def test_svd_pass_matches_dense_matrix_product(spark):
    rows = [(generate_text(i, 7 * i), 1.0 + i) for i in range(30)]
    texts = spark.createDataFrame(rows, "text string, weight double").coalesce(2)
    passages = latent.Passages.of(pa.array([text for text, _ in rows]))
    idf, n_strides = latent.compute_idf(texts)
    terms = np.unique(passages.strides)[:-1:2]
    passage_idx = np.flatnonzero(passages.is_passage)
    space = latent.LatentSpace(terms, idf, n_strides, texts, rank=4, passes=0)

    column_terms = terms[np.argsort(idf[terms], kind="stable")]
    matrix = (passages.terms(passage_idx)[:, :, None] == column_terms).sum(
        axis=1
    ) * idf[column_terms]
    matrix /= space.lengths(passages.terms(passage_idx))[:, None]
    basis = np.random.default_rng(0).standard_normal((len(terms), 5), np.float32)
    expected = matrix.T @ (matrix @ basis * (1.0 + passages.text[passage_idx, None]))
    np.testing.assert_allclose(
        space._gram_times(texts, basis), expected, rtol=1e-4, atol=1e-4
    )


def test_query_flags_all_documents_containing_benchmark_items(spark, medium_dir):
    def normalise(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [
        normalise(row.text)
        for row in queries.read_corpus(spark, medium_dir, "benchmark").collect()
    ]
    docs = {
        row.doc_id: normalise(row.text)
        for row in queries.read_corpus(spark, medium_dir).collect()
    }
    expected_ids = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    flagged = (
        queries.benchmark_contamination(spark, medium_dir)
        .filter("contaminated")
        .collect()
    )
    assert (
        expected_ids
        and expected_ids <= {row.doc_id for row in flagged}
        and len(flagged) <= 1.1 * len(expected_ids)
    )


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).count()
        == 0
    )
    assert drop_contaminated(
        make_documents_df(spark, EDGE_CASE_DOCS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_DOCS)
