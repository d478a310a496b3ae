"""Extract the main text of web pages by classifying text blocks with a decision tree.

Each page is parsed into a flat list of text blocks. A block's features are its word count and link density, those of
its two neighbours, and its structural context in the markup. MLlib fits the tree on a small table of labelled blocks
and runs inference. The blocks of a page stay contiguous throughout, so no shuffle is needed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgauge.functions.chance import DEFAULT_SEED
from crashgauge.llm.columns import text_or_empty
from crashgauge.llm.html_blocks import page_blocks
from crashgauge.llm.labelled_pages import CONTENT_MARK, LABELLED_PAGES
from crashgauge.llm.workers import map_runs, apply_row_udf
from crashgauge.session import create_small_dataframe

TREE_DEPTH = 8
BLOCK_SEPARATOR = "\n\n"
FEATURES = (
    "outside_share",
    "article_share",
    "headline",
    "link_density",
    "words",
    "previous_link_density",
    "previous_words",
    "next_link_density",
    "next_words",
)

_BLOCKS_SCHEMA = (
    "array<struct<text: string, words: int, link_density: double, "
    "article_share: double, furniture_share: double, headline: boolean>>"
)


def extract_text_blocks(
    pages: DataFrame, keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Parse ``html`` into one row per block, with ``page``, ``block_no``, ``text`` and the ``FEATURES`` columns.

    ``page`` is a struct of the ``keep`` columns. ``outside_share`` is the fraction of a block that the markup excludes
    from the article, either as boilerplate or by marking other blocks as the article. A page without text yields one
    row in which only ``page`` is set.
    """
    blocks = F.col("blocks")

    def add_neighbour_features(block: Column, index: Column) -> Column:
        neighbour_features = (
            F.coalesce(F.get(blocks, index + offset)[feature], F.lit(0)).alias(
                f"{prefix}_{feature}"
            )
            for prefix, offset in (("previous", -1), ("next", 1))
            for feature in ("words", "link_density")
        )
        return F.struct(
            block.alias("own"), F.struct(*neighbour_features).alias("around")
        )

    has_article = F.exists(
        blocks, lambda block: block["article_share"] > block["furniture_share"]
    )
    current = F.col("block.own")
    outside_share = F.greatest(
        current["furniture_share"],
        F.when(F.col("page_has_article"), 1 - current["article_share"]),
    )
    parsed = apply_row_udf(page_blocks, _BLOCKS_SCHEMA, text_or_empty("html"))
    return (
        pages.select(F.struct(*keep).alias("page"), parsed.alias("blocks"))
        .select("page", has_article.alias("page_has_article"), "blocks")
        .select(
            "page",
            "page_has_article",
            F.posexplode_outer(F.transform(blocks, add_neighbour_features)).alias(
                "block_no", "block"
            ),
        )
        .select(
            "page",
            "block_no",
            "block.own.*",
            "block.around.*",
            outside_share.alias("outside_share"),
        )
    )


def build_labelled_blocks(
    spark: SparkSession, labelled_pages: Sequence[str] = LABELLED_PAGES
) -> DataFrame:
    """Return the blocks of a small set of pages, with ``label`` 1 if they start with ``CONTENT_MARK``, else 0."""
    pages = create_small_dataframe(
        spark, enumerate(labelled_pages), "page_id int, html string"
    ).coalesce(1)
    return extract_text_blocks(pages).withColumn(
        "label", F.col("text").startswith(CONTENT_MARK).cast("double")
    )


def _feature_vector() -> Column:
    values = (F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in FEATURES)
    return array_to_vector(F.array(*values)).alias("features")


def fit_block_tree(
    labelled_blocks: DataFrame, max_depth: int = TREE_DEPTH
) -> DecisionTreeClassificationModel:
    """Fit a decision tree using Gini impurity on the ``extract_text_blocks`` rows with a non-null ``label``."""
    label = F.col("label").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    estimator = DecisionTreeClassifier(
        maxDepth=max_depth, seed=DEFAULT_SEED, rawPredictionCol="", probabilityCol=""
    )
    return estimator.fit(
        labelled_blocks.filter(F.col("label").isNotNull()).select(
            label, _feature_vector()
        )
    )


def _page_starts(blocks: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(blocks["block_no"].fill_null(0).to_numpy() == 0)


def _join_blocks(blocks: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    texts = blocks["text"]
    non_null_offsets = np.r_[
        0, texts.is_valid().to_numpy(zero_copy_only=False).cumsum()
    ]
    texts_by_page = pa.LargeListArray.from_arrays(
        non_null_offsets[np.r_[starts, len(blocks)]], texts.drop_null()
    )
    joined = pc.binary_join(texts_by_page, pa.scalar(BLOCK_SEPARATOR, texts.type))
    return pa.record_batch({"page": blocks["page"].take(starts), "text": joined})


def extract_main_text(
    pages: DataFrame,
    model: DecisionTreeClassificationModel,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``text`` (the content blocks concatenated in page order) for each input row.

    Duplicate rows are preserved. A null page, or one without content, yields an empty string. Truncated markup is
    closed at the end of the page. ``keep`` must not include a column named ``text``. Other columns are ignored.
    """
    predictions = model.transform(
        extract_text_blocks(pages, keep).select(
            "page", "block_no", "text", _feature_vector()
        )
    )
    blocks = predictions.select(
        "page",
        "block_no",
        F.when(F.col("prediction") == 1, F.col("text")).alias("text"),
    )
    page_texts = map_runs(
        blocks, _page_starts, _join_blocks, blocks.drop("block_no").schema.toNullable()
    )
    return page_texts.select("page.*", "text")
