"""Small synthetic corpora and shared helpers for the LLM tests."""

import os
from random import Random

from riskloom.session import create_small_df
from tests.support import spark_options

# Synthetic edge cases: blank texts, unusual whitespace, multiple scripts, tokenizer special tokens and one long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two  words ",
    "  ÄÖÜ Straße İstanbul \N{NO-BREAK SPACE} and\N{EM SPACE} \N{IDEOGRAPHIC SPACE}more\x85 \x1c end",
    "日本語のテキスト 🦄 привет \U0010fffd e\N{COMBINING ACUTE ACCENT} \x00 nul",
    "it's <|endoftext|> <s> </s> <unk> <0x41> \N{LOWER ONE EIGHTH BLOCK}marked \N{LOWER ONE EIGHTH BLOCK} 's",
    "line\n\n  indented\r\n \nlast\n",
    "x" * 5000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "place",
    "rank",
    "version",
    "group",
    "length",
    "score",
    "kept",
    "fingerprint",
    "spans",
    "a.b",
]


def tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def generate_text(seed, num_words):
    rng = Random(seed)
    syllables = ["an", "be", "ci", "do", "er", "fu", "ga", "hi", "jo", "ké"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def create_documents_df(spark, rows):
    """Create a DataFrame with three partitions from (doc_id, text) rows."""
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def edge_case_rows():
    """Return rows covering the edge-case texts, a very long text, duplicate rows, a duplicate ID and null IDs."""
    duplicate_id_rows = [
        (50, generate_text(1, 40)),
        (50, generate_text(1, 40)),
        (50, generate_text(2, 40)),
        (None, generate_text(1, 40)),
        (None, generate_text(3, 40)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-7, generate_text(0, 60_000)),
        *duplicate_id_rows,
        (None, None),
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"nullif('extra', '{name}') as `{name}`"
            for name in [*CONFLICTING_COLUMNS, "extra"]
        ),
    )


def disable_partition_coalescing(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones would."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    return spark_options(spark, options)


def brute_force_components(nodes, has_edge):
    """Map each node to its connected component (a frozenset) by checking all pairs."""
    components = {node: frozenset([node]) for node in nodes}
    for left in components:
        for right in components:
            if right not in components[left] and has_edge(left, right):
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components
