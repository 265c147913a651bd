import random
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from intentloop.llm.corpus import read_corpus_table
from intentloop.llm.decontamination.evidence import lcs_length
from intentloop.llm.decontamination.latent import (
    build_index,
    split_into_probes,
    build_passage_matrix,
    randomised_svd,
)
from intentloop.llm.decontamination.leaks import (
    LeakSearch,
    drop_contaminated,
    find_leaks,
)
from intentloop.llm.decontamination.passages import (
    Passages,
    extract_normalised_words,
    compute_idf,
)
from intentloop.llm.queries import benchmark_leaks
from intentloop.sources.formats import create_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import collect_rows, run_sql


def benchmark(spark, texts, answers=()):
    rows = [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)]
    for row, answer in zip(rows, answers):
        row["answer"] = answer
    return with_conflicting_columns(
        create_df(spark, rows, "item_id long, text string, answer string")
    )


def embed_in_random_text(rng, text):
    return f"{generate_text(rng, rng.randrange(300))} {text} {generate_text(rng, rng.randrange(300))}"


def test_finds_copies_when_items_far_outnumber_dimensions(spark):
    rng = random.Random(1)
    items = [generate_text(rng, rng.randrange(15, 120)) for _ in range(600)]
    copies = [
        *items[:100],
        *(item.upper().replace(" ", " |\n") for item in items[100:150]),
    ]
    copies += [replace_random_words(rng, item, 0.1) for item in items[150:250]]
    short_quotes = [" ".join(item.split()[3:10]) for item in items[250:350]]
    docs_df = documents(
        spark,
        [
            embed_in_random_text(rng, text)
            for text in copies + short_quotes + [""] * 200
        ],
    )
    leaks = (
        find_leaks(docs_df, benchmark(spark, items))
        .select("doc_id", "item_id")
        .collect()
    )
    assert sorted(leaks) == [(n, n) for n in range(250)]


def test_finds_paraphrases_and_excerpts(spark):
    rng = random.Random(2)
    question = [f"q{n}" for n in range(30)]
    long_item = [f"w{n}" for n in range(90)]
    reworded = " ".join(
        [*question[14:22], "or", *question[22:], "given", *question[:4]]
    )
    reordered = [
        *question[15:23],
        "or",
        *question[23:],
        *question[:8],
        "if",
        *question[8:15],
    ]
    texts = [f"{reworded} so it is Lake Oru", reworded, " ".join(reordered)]
    texts += [" ".join(long_item[30:55]), " ".join(reversed(question)), "Lake Oru"]
    benchmark_df = benchmark(
        spark, [" ".join(question), " ".join(long_item)], ["lake oru"]
    )
    leaks_df = find_leaks(
        documents(spark, [embed_in_random_text(rng, text) for text in texts]),
        benchmark_df,
    )
    assert sorted(
        leaks_df.select("doc_id", "item_id", "kind", "has_answer").collect()
    ) == [
        (0, 0, "paraphrase", True),
        (2, 0, "paraphrase", False),
        (3, 1, "excerpt", False),
    ]


def test_finds_every_occurrence_of_frequent_excerpt(spark):
    rng = random.Random(11)
    items = [generate_text(rng, 64) for _ in range(200)]
    words = items[0].split()
    quotes = [" ".join(["quote", *words[9:stop], "unquote"]) for stop in (22, 21, 9)]
    texts = [embed_in_random_text(rng, quote) for quote in quotes for _ in range(300)]
    # A matching word sequence must not span document boundaries.
    texts += [" ".join(words[9:16]), None, " ".join(words[16:22])]
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert sorted(leaks_df.select("doc_id", "item_id").collect()) == [
        (n, 0) for n in range(300)
    ]


def test_finds_all_excerpts_in_full_block(spark):
    rng = random.Random(12)
    items = [generate_text(rng, 64) for _ in range(3000)]
    starts = [rng.randrange(52) for _ in range(600)]
    texts = [
        embed_in_random_text(rng, " ".join(item.split()[n : n + 13]))
        for item, n in zip(items, starts)
    ]
    assert 0.95 < sum(map(len, items)) / 2**20 < 1
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert sorted(leaks_df.select("doc_id", "item_id").collect()) == [
        (n, n) for n in range(600)
    ]


def test_flags_short_item_only_when_answer_is_present(spark):
    # The questions and answers are synthetic.
    rng = random.Random(13)
    questions = [
        "Which lake feeds the Varn?",
        "Is the Varn red or deep blue?",
        "Why?",
        None,
    ]
    answers = ["Upper Lake Oru", "deep blue", "Because", generate_text(rng, 9)]
    qa_pairs = [f"{question} {answer}" for question, answer in zip(questions, answers)]
    texts = [*qa_pairs[:2], f"{answers[0]} {generate_text(rng, 900)} {questions[0]}"]
    texts += [
        *qa_pairs[2:],
        *questions[:2],
        answers[0],
        f"Which lake feeds a Varn? {answers[0]}",
    ]
    docs_df = documents(spark, [embed_in_random_text(rng, text) for text in texts])
    leaks_df = find_leaks(docs_df, benchmark(spark, questions, answers))
    assert sorted(
        leaks_df.select("doc_id", "item_id", "kind", "has_answer").collect()
    ) == [
        (0, 0, "copy", True),
        (1, 1, "copy", True),
        (2, 0, "copy", True),
    ]


def test_flags_reordered_clauses_but_not_reversed_words(spark):
    rng = random.Random(9)
    items = [
        [generate_text(rng, rng.randrange(7, 14)) for _ in range(4)] for _ in range(40)
    ]
    reordered = [" ".join(reversed(clauses)) for clauses in items]
    word_reversed = [" ".join(reversed(" ".join(clauses).split())) for clauses in items]
    docs_df = documents(
        spark, [embed_in_random_text(rng, text) for text in reordered + word_reversed]
    )
    leaks_df = find_leaks(
        docs_df, benchmark(spark, [" ".join(clauses) for clauses in items])
    )
    assert sorted(leaks_df.select("doc_id", "item_id").collect()) == [
        (n, n) for n in range(40)
    ]


def test_handles_unicode_variants_and_scripts_without_spaces(spark):
    rng = random.Random(10)
    latin = generate_text(rng, 30).replace("a", "ä")
    han, *han_fillers = (
        "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(40)) for _ in "abc"
    )
    texts = [
        unicodedata.normalize("NFD", latin),
        "\N{SOFT HYPHEN}".join(latin),
        "\N{ZERO WIDTH JOINER}".join(latin),
        latin.translate({code: code + 0xFEE0 for code in range(0x21, 0x7F)}),
        han.join(han_fillers),
        "".join(han_fillers),
    ]
    docs_df = documents(
        spark, [None, *(embed_in_random_text(rng, text) for text in texts)]
    )
    leaks_df = find_leaks(docs_df, benchmark(spark, [latin, han])).sort("doc_id")
    expected = [(1, 0, 1), (2, 0, 1), (3, 0, 1), (4, 0, 1), (5, 1, 1)]
    assert leaks_df.select("doc_id", "item_id", "lcs_share").collect() == expected


def test_drop_contaminated_handles_edge_cases_skew_and_multiple_blocks(spark):
    rng = random.Random(3)
    items = [
        generate_text(rng, 9),
        generate_text(rng, 15),
        generate_text(rng, 2000),
        "too short",
        None,
        "",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        "too short",
        *(generate_text(rng, 100) for _ in range(60)),
    ]
    contaminated = [
        items[0],
        f"{generate_text(rng, 250_000)} {items[1]}",
        embed_in_random_text(rng, items[2]),
    ]
    contaminated += [
        f"{generate_text(rng, 40)} {items[1]} {generate_text(rng, 40)}"
        for _ in range(60)
    ]
    docs_df = documents(spark, clean + contaminated, [None, 1, 1] * 50)
    decontaminated_df = drop_contaminated(
        docs_df, benchmark(spark, items * 2), block_bytes=10_000
    )
    assert decontaminated_df.collect() == docs_df.limit(len(clean)).collect()


def test_multi_pass_search_matches_single_pass(spark, as_on_a_cluster, monkeypatch):
    rng = random.Random(7)
    items = [generate_text(rng, 40) for _ in range(12)]
    rows = [
        {"item_id": [None, 1, 2, 3][n % 4], "text": text}
        for n, text in enumerate(items)
    ]
    benchmark_df = create_df(spark, rows, "item_id long, text string")
    clean = [*EDGE_CASE_TEXTS, *[generate_text(rng, 100)] * 20]
    contaminated = [
        embed_in_random_text(rng, replace_random_words(rng, item, 0.1))
        for item in items
    ] + [" ".join(items)] * 9
    docs_df = documents(spark, clean + contaminated, [None, 1, 1] * 16)
    single_pass_leaks = find_leaks(docs_df, benchmark_df, block_bytes=1000).collect()

    blocks_by_pass = []
    original_method = LeakSearch._shipped
    monkeypatch.setattr(
        LeakSearch,
        "_shipped",
        lambda *args: blocks_by_pass.append(original_method(*args))
        or blocks_by_pass[-1],
    )
    options = {"block_bytes": 1000, "blocks_per_pass": 2}
    assert Counter(find_leaks(docs_df, benchmark_df, **options).collect()) == Counter(
        single_pass_leaks
    )
    assert len(single_pass_leaks) == 12 + 9 * 4
    assert [len(blocks) for blocks in blocks_by_pass] == [2, 1]
    decontaminated_df = drop_contaminated(docs_df, benchmark_df, **options)
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert Counter(decontaminated_df.collect()) == Counter(
        docs_df.limit(len(clean)).collect()
    )


def test_handles_more_blocks_than_items(spark):
    text = generate_text(random.Random(8), 30)
    docs_df = documents(spark, [text, None])
    benchmark_df = benchmark(spark, [text])
    leaks_df = find_leaks(
        docs_df, benchmark_df, block_bytes=len(text) // 2, blocks_per_pass=1
    )
    assert leaks_df.select("doc_id", "item_id").collect() == [(0, 0)]


def test_handles_empty_inputs(spark):
    text = generate_text(random.Random(4), 30)
    assert find_leaks(documents(spark, []), benchmark(spark, [text])).isEmpty()
    assert find_leaks(
        documents(spark, [text]), benchmark(spark, []).drop("answer")
    ).isEmpty()


def test_sample_leaks_match_reference_sql(spark, sample):
    actual = {
        (row["doc_id"], row["item_id"])
        for row in collect_rows(benchmark_leaks(spark, sample))
    }
    normalise_expr = (
        r"regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g').trim() AS bare"
    )
    expected = run_sql(
        sample,
        f"""SELECT doc_id, item_id FROM (SELECT doc_id, {normalise_expr} FROM documents) d
        JOIN (SELECT item_id, {normalise_expr} FROM benchmark) b ON contains(d.bare, b.bare)""",
    )
    assert actual == {(row["doc_id"], row["item_id"]) for row in expected} != set()


def to_dense_matrix(terms, weights, vocabulary):
    matrix = np.zeros((len(terms), len(vocabulary)), np.float32)
    rows, positions = np.nonzero(np.isin(terms, vocabulary))
    columns = np.searchsorted(vocabulary, terms[rows, positions])
    np.add.at(matrix, (rows, columns), weights[rows, positions])
    return matrix


def get_exact_and_retrieved_pairs(texts, items, background, idf):
    """Return the (passage, probe) pairs with exact cosine >= 0.3, and those the index retrieves."""
    item_words = extract_normalised_words(items)
    corpus_words = extract_normalised_words(texts)
    index = build_index(item_words, background, idf, 192)
    passages = Passages.cut(corpus_words.hashes, corpus_words.offsets)

    def to_unit_vectors(batch):
        terms = batch.terms()
        return to_dense_matrix(
            terms, idf[terms] / batch.norms(idf)[:, None], index.vocabulary
        )

    similarities = (
        to_unit_vectors(passages) @ to_unit_vectors(split_into_probes(item_words)[0]).T
    )
    exact_pairs = set(map(tuple, np.argwhere(similarities >= 0.3).tolist()))
    return exact_pairs, {
        (passage, probe) for passage, probe, _ in index.candidates(passages, idf, 0.3)
    }


def test_recall_against_exact_cosine_similarity(spark):
    rng = random.Random(5)
    items = [generate_text(rng, rng.randrange(15, 33)) for _ in range(500)]
    texts = [
        embed_in_random_text(rng, replace_random_words(rng, item, 0.2))
        for item in items[:200]
    ]
    docs_df = documents(spark, texts).select("text")
    idf = compute_idf(docs_df)
    background = build_passage_matrix(
        docs_df.limit(30), spark.sparkContext.broadcast(idf)
    )
    exact_pairs, retrieved_pairs = get_exact_and_retrieved_pairs(
        pa.array(texts), pa.array(items), background, idf
    )
    assert len(retrieved_pairs & exact_pairs) >= 0.9 * len(exact_pairs) > 200
    assert len(retrieved_pairs) < 3 * len(exact_pairs)


def test_recall_on_sample_documents(spark, sample):
    tables = [
        read_corpus_table(spark, sample, name) for name in ("documents", "benchmark")
    ]
    search = LeakSearch(*tables)
    texts, items = (table.toArrow()["text"].combine_chunks() for table in tables)
    exact_pairs, retrieved_pairs = get_exact_and_retrieved_pairs(
        texts, items, search.background, search.idf.value
    )
    assert len(retrieved_pairs & exact_pairs) >= 0.9 * len(exact_pairs) > 20


def test_randomised_svd_recovers_top_singular_values_and_vectors(spark):
    rng = np.random.default_rng(6)
    vocabulary = np.arange(121)
    terms = rng.integers(1, 121, (5, 32))[rng.integers(5, size=400)]
    terms[:, :3] = rng.integers(1, 200, (400, 3))
    weights = rng.uniform(0.9, 1.1, terms.shape)
    rows = [
        {"terms": t, "weights": w} for t, w in zip(terms.tolist(), weights.tolist())
    ]
    matrix_df = create_df(
        spark, rows, "terms array<int>, weights array<float>"
    ).repartition(9)
    values, vectors = randomised_svd(matrix_df, vocabulary, 5)
    _, exact_values, exact_vectors = np.linalg.svd(
        to_dense_matrix(terms, weights, vocabulary)
    )
    assert values == pytest.approx(exact_values[:5], rel=1e-3)
    assert np.abs(np.diag(exact_vectors[:5] @ vectors)) == pytest.approx(
        np.ones(5), abs=1e-3
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_lcs_length_matches_dynamic_programming(pattern, words):
    row = [0] * (len(words) + 1)
    for symbol in pattern:
        prev_row, row = row, [0]
        for i, word in enumerate(words):
            row.append(
                prev_row[i] + 1 if word == symbol else max(prev_row[i + 1], row[-1])
            )
    assert lcs_length(pattern, words) == row[-1]
