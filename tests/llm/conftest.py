import pandas as pd
import pytest


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id")[
        "text"
    ]


@pytest.fixture(scope="session")
def sample_labels(sample_dir):
    return pd.read_parquet(f"{sample_dir}/labels.parquet")
