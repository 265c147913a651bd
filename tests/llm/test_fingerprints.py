import os
import random

from pyspark.sql import functions as F

from intentloop.llm.fingerprints import (
    common_extension,
    fingerprint,
    fingerprint_similarity,
    spans_equal,
)
from intentloop.sources.formats import create_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import collect_rows


def create_pairs_df(spark, rows):
    columns = ["left", "right", "here", "there", "length"]
    schema = "left string, right string, here int, there long, length int"
    return with_conflicting_columns(
        create_df(spark, [dict(zip(columns, row)) for row in rows], schema)
    )


def test_spans_equal_and_common_extension_match_brute_force(spark):
    rng = random.Random(1)

    def random_text():
        chars = rng.choices("aaaa😀\0", k=rng.randrange(14))
        return "".join(chars) if rng.random() < 0.9 else None

    def random_int():
        return rng.choice([None, -1, *range(8), *range(4)])

    rows = [
        (random_text(), random_text(), random_int(), random_int(), random_int())
        for _ in range(3000)
    ]
    long_text = generate_text(rng, 300_000)
    rows.append((long_text + "a", "xyz" + long_text + "b", 0, 3, len(long_text)))
    span_cols = [F.col(name) for name in ("left", "here", "right", "there")]
    result_cols = {
        "equal": spans_equal(*span_cols, F.col("length")),
        "extension": common_extension(*span_cols),
    }
    for row in collect_rows(create_pairs_df(spark, rows).withColumns(result_cols)):
        left = row["left"] or ""
        right = row["right"] or ""
        length = row["length"]
        expected_equal = expected_extension = None
        if row["here"] in range(len(left) + 1) and row["there"] in range(
            len(right) + 1
        ):
            left = left[row["here"] :]
            right = right[row["there"] :]
            expected_extension = len(os.path.commonprefix([left, right]))
            if length in range(min(len(left), len(right)) + 1):
                expected_equal = left[:length] == right[:length]
        assert (row["equal"], row["extension"]) == (expected_equal, expected_extension)


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    # The Thue-Morse string and its complement collide under every polynomial hash modulo 2^64.
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    texts = [
        *EDGE_CASE_TEXTS,
        "\0",
        "\0\0",
        thue_morse,
        thue_morse.translate({97: 98, 98: 97}),
    ] * 3
    rows = collect_rows(
        documents(spark, texts).withColumn("print", fingerprint(F.col("text")))
    )
    distinct_pairs = {(row["text"] or "", row["print"]) for row in rows}
    full_text_hashes = {digest[8:24] for _, digest in distinct_pairs}
    assert (
        len(distinct_pairs)
        == len({text for text, _ in distinct_pairs})
        == len(full_text_hashes)
    )


def test_similarity_is_close_lower_bound_on_common_prefix_ratio(spark):
    text = generate_text(random.Random(2), 3000)
    rows = [
        (text, text[:end] + "#" * 9) for end in (0, 1, 5, 9, 100, 1023, 9000, len(text))
    ]
    rows += [(text, text), (None, ""), ("", "a"), (text[:50], text)]
    similarity = fingerprint_similarity(F.col("ours"), F.col("theirs"))
    fingerprint_cols = {
        "ours": fingerprint(F.col("left")),
        "theirs": fingerprint(F.col("right")),
    }
    for row in collect_rows(
        create_pairs_df(spark, rows)
        .withColumns(fingerprint_cols)
        .withColumn("near", similarity)
    ):
        texts = [row["left"] or "", row["right"] or ""]
        prefix_ratio = (
            len(os.path.commonprefix(texts)) / max(map(len, texts)) if any(texts) else 1
        )
        assert 0.8 * prefix_ratio <= row["near"] <= prefix_ratio
        assert (row["near"] == 1) == (texts[0] == texts[1])


def test_similarity_measures_overlap_regardless_of_edit_position(spark):
    rng = random.Random(3)
    text = generate_text(rng, 30_000)
    edited_text = " ".join(
        word if n % 50 else "😀" for n, word in enumerate(text.split())
    )
    cases = [
        ("#" + text, 0.99, 1),
        (f"## {text[9:-9]} ##", 0.99, 1),
        (text[70_000:] + text[:70_000], 0.99, 1),
        (edited_text, 0.7, 0.99),
        ("#" + text * 2, 0.49, 0.5),
        (generate_text(rng, 30_000), 0, 0.01),
    ]
    fingerprint_cols = {
        "ours": fingerprint(F.col("left")),
        "theirs": fingerprint(F.col("right")),
    }
    pairs_df = create_pairs_df(
        spark, [(text, case[0], n) for n, case in enumerate(cases)]
    ).withColumns(fingerprint_cols)
    for case_index, similarity in pairs_df.select(
        "here", fingerprint_similarity(F.col("ours"), F.col("theirs"))
    ).collect():
        assert cases[case_index][1] <= similarity < cases[case_index][2]


def test_fingerprint_does_not_depend_on_neighbouring_rows(spark):
    rng = random.Random(4)
    texts = rng.choices([generate_text(rng, n) for n in range(100)], k=3000)
    fingerprints_df = documents(spark, texts).select(fingerprint(F.col("text")))
    assert fingerprints_df.distinct().count() == len(set(texts))


def test_handles_empty_input(spark):
    assert collect_rows(documents(spark, []).select(fingerprint(F.col("text")))) == []
