"""Tests that check prefix hashes against direct string comparison."""

import random
from os.path import commonprefix

from pyspark.sql import functions as F

from crashgauge.llm.fingerprints import (
    BASES,
    PRIMES,
    PrefixHashes,
    compare_spans,
    compare_texts,
    fingerprint,
)
from crashgauge.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
)

SPANS_SCHEMA = "array<struct<left_start: bigint, right_start: bigint, length: bigint>>"


def test_prefix_hashes_match_polynomial_hash_across_block_boundaries():
    text = "\U0010ffff" * 4096 + generate_text(1, 900)
    hashes = PrefixHashes(text)
    for end in (0, 1, 4095, 4096, 4097, 8192, len(text)):
        assert hashes.at(end) == [
            sum(
                (ord(char) + 1) * pow(base, index, prime)
                for index, char in enumerate(text[:end])
            )
            % prime
            for base, prime in zip(BASES, PRIMES, strict=True)
        ]


def test_only_equal_texts_share_a_fingerprint(spark):
    # This pair of Thue-Morse words collides for every odd base if the modulus is a power of two.
    thue_morse_words = [
        "".join(letters[index.bit_count() % 2] for index in range(4096))
        for letters in ("ab", "ba")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\x00\x00",
        "ab",
        "ba",
        *thue_morse_words,
    ]
    df = documents(spark, texts).withColumn("fingerprint", F.lit(0))
    rows = df.withColumn("fingerprint", fingerprint(F.col("text"))).collect()
    pairs = {(row["text"] or "", row["fingerprint"]) for row in rows}
    assert len(rows) == len(texts)
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
    )


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    long_text = generate_text(2, 300_000)
    pairs = [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    pairs += [
        ("aaaa", "aa"),
        ("abXcd", "abYYcd"),
        (long_text, long_text),
        (long_text, long_text[:999_999] + "#" + long_text[1_000_000:]),
    ]
    df = create_small_dataframe(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    compared_df = df.select("n", compare_texts(F.col("a"), F.col("b"))["others"][0])
    assert "Exchange" not in get_executed_plan(compared_df)
    for n, comparison in compared_df.collect():
        left, right = (text or "" for text in pairs[n])
        prefix_length = len(commonprefix([left, right]))
        suffix_length = len(
            commonprefix([left[prefix_length:][::-1], right[prefix_length:][::-1]])
        )
        similarity = (
            1.0
            if left == right
            else (prefix_length + suffix_length) / max(len(left), len(right))
        )
        assert comparison[1:] == (prefix_length, suffix_length, similarity)


def test_span_comparison_matches_string_comparison(spark):
    rng = random.Random(3)
    left = "".join(rng.choices("aé", weights=[30, 1], k=9000))
    right = left[4000:] + left[:5000]
    spans = [
        (rng.randint(0, 9000), rng.randint(0, 10_000), rng.randrange(40))
        for _ in range(400)
    ]
    spans += [(4000, 0, 5000), (4000, 0, 5001), (0, 5000, 5000), (9000, 10_000, 0)]
    invalid_spans = [None, (None, 0, 1), (-1, 0, 1), (0, 0, -1), (9001, 0, 0)]
    df = create_small_dataframe(
        spark,
        [(left, right, spans + invalid_spans), (None, None, None)],
        f"a string, b string, spans {SPANS_SCHEMA}",
    )
    [(comparisons,), (null_result,)] = df.select(
        compare_spans(F.col("a"), F.col("b"), F.col("spans"))
    ).collect()
    prefix_lengths = [len(commonprefix([left[i:], right[j:]])) for i, j, _ in spans]
    expected = [
        (length <= prefix_length, prefix_length)
        for (_, _, length), prefix_length in zip(spans, prefix_lengths, strict=True)
    ]
    assert comparisons == expected + [None] * len(invalid_spans)
    assert null_result is None


def test_empty_table_produces_no_fingerprints(spark):
    assert documents(spark, []).select(fingerprint(F.col("text"))).collect() == []
