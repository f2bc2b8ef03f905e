"""Extract the main text of web pages using gradient-boosted trees over DOM node features.

The model scores each node with the log-odds that it contains main text. Each page is then decoded jointly by
finding the most likely set of nodes, where selecting a node requires selecting its ancestors. A content-like
paragraph in a sidebar is therefore dropped unless its score outweighs the negative scores of its containers.

The model is trained on pages pseudo-labelled from unambiguous markup and on synthetic pages (see
``page_layouts``). Extraction runs in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    ArrayFunction,
    build_list_array,
    chunked_udf,
    iter_chunks,
)
from riskloom.llm.dom import FEATURES, TEXT_TAG, DomForest
from riskloom.llm.page_layouts import CONTENT_ATTRIBUTE, compose_page
from riskloom.models import export
from riskloom.models.estimators import FittedModel
from riskloom.models.scoring import build_predictor
from riskloom.session import checkpoint, new_shared_path

MAX_PAGES = 200
SYNTHETIC_PAGES = 800
NUM_TREES = 20
TREE_DEPTH = 6

_NODES_DDL = "features array<double>, label double"
_FIT_TASKS = 4


@dataclass(frozen=True)
class ContentExtractor:
    """Main text extractor. ``trees`` uses the ``riskloom.models.export`` format; hyperparameters bound its size."""

    trees: pa.Table

    def extract(
        self, pages: DataFrame, html: str = "html", output: str = "text"
    ) -> DataFrame:
        """Add a column with each page's main text, or an empty string if the page is null or has none.

        Character references are decoded, whitespace within a block is collapsed to a single space, and blocks
        are emitted one per line in document order. A ``br`` element ends a block.
        """
        return pages.withColumn(
            output, chunked_udf(self._main_texts, "string")(pages[html])
        )

    def _main_texts(self) -> ArrayFunction:
        predict = build_predictor(self.trees, 0, list(FEATURES))

        def extract_main_texts(pages: pa.Array) -> pa.Array:
            forest = DomForest(pages.to_pylist())
            probabilities = np.clip(predict(forest.features()), 1e-9, 1 - 1e-9)
            is_content = decode(
                forest, np.log(probabilities / (1 - probabilities))
            ) & forest.has_tag(TEXT_TAG)
            page_spans = pairwise([*forest.roots, len(is_content)])
            page_blocks = (
                compress(forest.nodes[start:end], is_content[start:end])
                for start, end in page_spans
            )
            return pa.array(
                ["\n".join(node.text for node in blocks) for blocks in page_blocks],
                pa.string(),
            )

        return extract_main_texts


def fit_extractor(
    pages: DataFrame,
    max_pages: int = MAX_PAGES,
    synthetic_pages: int = SYNTHETIC_PAGES,
    html: str = "html",
) -> ContentExtractor:
    """Fit an extractor on ``synthetic_pages`` generated pages and up to ``max_pages`` hash-sampled ``pages``."""
    spark = pages.sparkSession
    sample_key = F.shiftrightunsigned(F.xxhash64("html"), 11) / 2**53
    sampled = pages.select(pages[html].alias("html")).filter(
        sample_key < 2 * max_pages / max(1, pages.count())
    )
    real = (
        sampled.orderBy(sample_key)
        .limit(max_pages)
        .mapInArrow(_pseudo_label_nodes, _NODES_DDL)
    )
    synthetic = spark.range(synthetic_pages, numPartitions=_FIT_TASKS).mapInArrow(
        _generate_synthetic_nodes, _NODES_DDL
    )

    # Partition and sort by row values so that training produces the same trees on any cluster.
    nodes = (
        real.union(synthetic)
        .repartition(_FIT_TASKS, "features")
        .sortWithinPartitions("features", "label")
    )
    vector = array_to_vector("features").alias(
        "features", metadata={"ml_attr": {"num_attrs": len(FEATURES)}}
    )
    classifier = GBTClassifier(
        maxIter=NUM_TREES,
        maxDepth=TREE_DEPTH,
        stepSize=0.5,
        minInstancesPerNode=5,
        seed=0,
    )
    gbt_model = classifier.fit(
        checkpoint(nodes.select(vector, "label").coalesce(_FIT_TASKS))
    )

    model = FittedModel("boosted_trees", {}, FEATURES, [], gbt_model)
    path = new_shared_path(spark, "extractor")
    model.save(spark, path)
    return ContentExtractor(
        export.export_model_definition(spark, model, path).toArrow()
    )


def decode(forest: DomForest, logits: np.ndarray) -> np.ndarray:
    """Return a node mask of each page's rooted subtree with the highest total log-odds. Roots are always kept."""
    scores = logits.tolist()
    parents = forest.parent.tolist()
    for node in reversed(range(len(scores))):
        scores[parents[node]] += max(0.0, scores[node])
    is_pruned = np.array(scores) <= 0
    is_pruned[forest.roots] = False
    return forest.above(is_pruned) == 0


def _generate_synthetic_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forest = DomForest(map(compose_page, batch["id"].to_pylist()))
        is_content = np.array(
            [CONTENT_ATTRIBUTE in node.attributes for node in forest.nodes]
        )
        yield _build_training_batch(
            forest.features(),
            forest.below(is_content[forest.parent] & forest.has_tag(TEXT_TAG)) > 0,
        )


def _pseudo_label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label nodes on pages where a single ``article`` contains most of the text.

    The article's attribute-free paragraphs and title are positives. Nodes outside it are negatives.
    """
    for pages in (chunk for batch in batches for chunk in iter_chunks(batch["html"])):
        forest = DomForest(pages.to_pylist())
        chars = forest.below(forest.own_chars)
        is_article = forest.has_tag("article")
        is_main_article = (
            is_article
            & (forest.below(is_article)[forest.root] == 1)
            & (2 * chars > chars[forest.root])
        )
        has_no_attributes = np.array([not node.attributes for node in forest.nodes])
        is_content_block = (
            is_main_article[forest.parent]
            & forest.has_tag("p", "h1")
            & has_no_attributes
        )
        is_positive = (
            forest.below(is_content_block[forest.parent] & forest.has_tag(TEXT_TAG)) > 0
        )
        is_article_or_h1 = is_main_article | forest.has_tag("h1")
        is_negative = (
            forest.above(is_article_or_h1) + forest.below(is_article_or_h1) == 0
        ) & (forest.below(is_main_article)[forest.root] > 0)
        yield _build_training_batch(
            forest.features()[is_positive | is_negative],
            is_positive[is_positive | is_negative],
        )


def _build_training_batch(features: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    vectors = build_list_array(
        np.arange(len(labels) + 1) * len(FEATURES), features.ravel()
    )
    return pa.record_batch({"features": vectors, "label": labels.astype(float)})
