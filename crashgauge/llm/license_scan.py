"""License detection using n-gram matching and diagonal voting.

Every word n-gram of every text is hashed and joined to its positions in the templates. Each hit votes for its
diagonal: the word offset at which the template would start. An insertion or deletion shifts later votes to an adjacent
diagonal, so nearby diagonals are merged into bands. Bands with enough votes are joined back to their text and verified
by the minimum word-level edit distance between the template and a span of the text.

Texts are read twice, and a Bloom filter avoids shuffling those without a candidate band. Only DataFrame functions are
used, and hits and bands are only grouped within a document.
"""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashgauge.llm.columns import ascii_lower, text_or_empty
from crashgauge.llm.license_texts import STANDARD_TEMPLATES
from crashgauge.llm.sieve import split_by_bloom_filter
from crashgauge.operators.basics import compute_once
from crashgauge.session import create_small_dataframe
from crashgauge.sources.tables import scratch_table

# After ASCII lowercasing, a word is a run of digits, a-z and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 4
MIN_SIMILARITY = 0.8
# Limit the total size because templates are broadcast, both as word arrays and as one row per n-gram.
MAX_TEMPLATE_BYTES = 4 * 2**20


class _TemplateIndex(NamedTuple):
    gram_lengths: list[int]
    grams: DataFrame
    templates: DataFrame


def _build_template_index(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]],
    ngram_size: int,
    min_similarity: float,
) -> _TemplateIndex:
    tokenized = [
        re.findall(WORD, text.encode().lower().decode()) for _, text in templates
    ]
    if (
        not (tokenized and all(tokenized))
        or sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES
    ):
        raise ValueError(
            f"there must be templates, each with a word, and of {MAX_TEMPLATE_BYTES} bytes at most"
        )
    edit_limits = [
        math.floor(len(words) * (1 - min_similarity) + 1e-9) for words in tokenized
    ]
    # At least this many consecutive words stay intact, wherever the allowed edits occur.
    intact_runs = [
        max(1, len(words) // (max_edits + 1))
        for words, max_edits in zip(tokenized, edit_limits, strict=True)
    ]
    # Templates that could lose every n-gram share one smaller n, since each distinct n costs a hash per corpus word.
    lengths = [
        ngram_size if run >= ngram_size else min(intact_runs) for run in intact_runs
    ]
    ngram_rows, template_rows = [], []
    for template_id, ((label, _), words, length) in enumerate(
        zip(templates, tokenized, lengths, strict=True)
    ):
        positions, max_edits = range(len(words) - length + 1), edit_limits[template_id]
        ngram_rows += [
            (template_id, pos, words[pos : pos + length]) for pos in positions
        ]
        # Each edit invalidates at most n of the template's n-grams.
        min_votes = max(1, len(positions) - length * max_edits)
        template_rows.append((template_id, label, words, max_edits, min_votes))

    ngrams = create_small_dataframe(
        spark, ngram_rows, "template int, place int, words array<string>"
    )
    schema = "template int, label string, wording array<string>, max_edits int, least_votes int"
    return _TemplateIndex(
        sorted(set(lengths)),
        F.broadcast(
            ngrams.select(
                "template", "place", F.xxhash64(F.size("words"), "words").alias("gram")
            )
        ),
        F.broadcast(create_small_dataframe(spark, template_rows, schema)),
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD), 0).alias(
        "words"
    )


def _match_ngrams(texts: DataFrame, index: _TemplateIndex) -> DataFrame:
    """Return the n-grams that match a template, plus one sentinel row with a null template per input row."""
    tokenized = texts.select("document", _tokenize())
    pos = F.col("at")
    hashes = [
        F.xxhash64(
            F.lit(length), *(F.get("words", pos + offset) for offset in range(length))
        )
        for length in index.gram_lengths
    ]
    # Codegen fuses these steps into one loop, so a text's exploded rows share its word array instead of copying it.
    return (
        tokenized.withColumn(
            "at", F.explode(F.sequence(F.lit(-1), F.size("words") - 1))
        )
        .withColumn("gram", F.explode_outer(F.when(pos >= 0, F.array(*hashes))))
        .join(index.grams, "gram", "left")
        .filter(F.col("template").isNotNull() | (pos < 0))
        .select(
            "document",
            F.size("words").alias("n_words"),
            "template",
            "at",
            (pos - F.col("place")).alias("diagonal"),
        )
    )


def _find_candidate_bands(hits: DataFrame, index: _TemplateIndex) -> DataFrame:
    """Return bands with enough votes, each with its ``lowest`` diagonal and exclusive end word (``limit``).

    A band is a diagonal with the most votes within ``max_edits`` of it, plus those neighbours. Its width depends only
    on the template, so a chain of spurious partial matches cannot extend it beyond one notice.
    """
    diagonals = hits.groupBy("document", "template", "diagonal").agg(
        F.count("*").alias("votes")
    )
    # Window frame bounds are the same for all rows, so scale each diagonal by its template's edit limit.
    scaled_diagonal = F.col("diagonal") / (F.col("max_edits") + 0.5)
    band_window = (
        Window.partitionBy("document", "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    peak_diagonal = F.max_by("diagonal", F.struct("votes", -F.col("diagonal"))).over(
        band_window
    )
    return (
        diagonals.join(index.templates, "template")
        .select(
            "document",
            "template",
            (F.col("diagonal") == peak_diagonal).alias("peak"),
            (F.sum("votes").over(band_window) >= F.col("least_votes")).alias("elected"),
            (F.col("diagonal") - F.col("max_edits")).alias("lowest"),
            (F.col("diagonal") + F.col("max_edits") + F.size("wording")).alias("limit"),
        )
        .filter("peak AND elected")
    )


def _extract_passages(bands: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct band with the words it covers (``passage``) and their start ``offset`` in the text."""
    band_list = F.collect_list(F.struct("template", "lowest", "limit")).alias("bands")
    bands_by_doc = scratch_table(bands.groupBy("document").agg(band_list))
    candidate_texts, _ = split_by_bloom_filter(
        texts, F.col("document"), bands_by_doc.select("document")
    )
    offset = F.greatest("lowest", F.lit(0))
    passage = F.slice("words", offset + 1, F.col("limit") - offset)
    return (
        candidate_texts.join(bands_by_doc, "document")
        .select("document", "bands", _tokenize())
        .select("document", "words", F.inline("bands"))
        .select(
            "document",
            "template",
            "lowest",
            offset.alias("offset"),
            passage.alias("passage"),
        )
        .distinct()
    )


def _best_alignment() -> Column:
    """Return the band's span closest to the template, as ``edits`` (edit distance), ``start`` and exclusive ``end``.

    Ties are broken by fewest ``shifts`` (insertions and deletions), then by earliest position. The span may extend past
    the text boundaries, where no word matches. The dynamic programming table holds one cell per diagonal of the band.
    Even and odd diagonals advance by one word on alternate steps, since each depends on both of its neighbours.
    """
    template_len = F.size("wording")
    max_edits = F.col("max_edits")
    lowest = F.col("lowest")
    offset = F.col("offset")

    def make_cell(edits: Column, indels: Column, start: Column) -> Column:
        return F.struct(
            edits.alias("edits"), indels.alias("shifts"), start.alias("start")
        )

    def init_cell(diag: Column) -> Column:
        return make_cell(F.lit(0), F.lit(0), lowest + diag)

    def finalize_cell(cell: Column, diag: Column) -> Column:
        return cell.withField("end", lowest + diag + template_len)

    def update_cells(cells: Column, step: Column) -> Column:
        def update_cell(cell: Column, diag: Column) -> Column:
            pos = F.shiftright(step - diag, 1)
            is_match = F.get("passage", lowest + diag + pos - offset).eqNullSafe(
                F.get("wording", pos)
            )
            neighbour = F.least(F.get(cells, diag - 1), F.get(cells, diag + 1))
            best = F.least(
                make_cell(
                    cell["edits"] + (~is_match).cast("int"),
                    cell["shifts"],
                    cell["start"],
                ),
                F.when(
                    max_edits > 0,
                    make_cell(
                        neighbour["edits"] + 1,
                        neighbour["shifts"] + 1,
                        neighbour["start"],
                    ),
                ),
            )
            return F.when(
                ((step - diag) % 2 == 0) & pos.between(0, template_len - 1), best
            ).otherwise(cell)

        return F.transform(cells, update_cell)

    diags = F.sequence(F.lit(0), 2 * max_edits)
    steps = F.sequence(F.lit(0), 2 * (template_len - 1 + max_edits))
    alignment = F.array_min(
        F.transform(
            F.aggregate(steps, F.transform(diags, init_cell), update_cells),
            finalize_cell,
        )
    )
    # Fast path: skip the edit distance computation for an exact match on the band's middle diagonal.
    middle = lowest + max_edits - offset
    is_exact_match = F.when(
        middle >= 0, F.slice("passage", middle + 1, template_len) == F.col("wording")
    )
    return F.when(
        is_exact_match, finalize_cell(init_cell(max_edits), max_edits)
    ).otherwise(alignment)


def _verify_matches(passages: DataFrame, index: _TemplateIndex) -> DataFrame:
    return (
        compute_once(passages.join(index.templates, "template"), best=_best_alignment())
        .filter("best.edits <= max_edits")
        .withColumn("first_word", F.greatest("best.start", "offset"))
        .withColumn(
            "end_word", F.least("best.end", F.col("offset") + F.size("passage"))
        )
        .withColumn("similarity", 1 - F.col("best.edits") / F.size("wording"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Find license matches, returning ``doc_id``, ``n_words`` and ``spans`` (in text order) for each input row.

    Each span has ``first_word`` (zero-based), ``end_word`` (exclusive), the ``template`` index, its ``label`` and a
    ``similarity`` of 1 - word edits / template length. Duplicate rows and null ids are preserved. Null or empty text
    has no words and no spans. Other columns are ignored. ``docs`` must return the same rows each time it is read.
    """
    index = _build_template_index(
        docs.sparkSession, templates, ngram_size, min_similarity
    )
    text = text_or_empty()
    texts = docs.select(
        F.struct("doc_id", F.xxhash64(text).alias("content")).alias("document"),
        text.alias("text"),
    )
    match_rows = scratch_table(_match_ngrams(texts, index))
    hits = (
        match_rows.filter(F.col("template").isNotNull())
        .distinct()
        .repartition("document")
    )
    span = F.struct("first_word", "end_word", "template", "label", "similarity")
    passages = _extract_passages(_find_candidate_bands(hits, index), texts)
    spans_by_doc = (
        _verify_matches(passages, index)
        .groupBy("document")
        .agg(F.collect_set(span).alias("spans"))
    )
    return (
        match_rows.filter(F.col("template").isNull())
        .join(spans_by_doc, "document", "left")
        .select(
            "document.doc_id",
            F.col("n_words").cast("bigint"),
            F.coalesce(F.sort_array("spans"), F.array()).alias("spans"),
        )
    )
